"""DuckDB reference SQL for the web analytics queries and load jobs."""

from civiclake.plans.duckdb_sql import elements, try_parse_json, number, whole_number
from civiclake.plans.web.responses import REPORTS


def responses_cte(condition: str = "true") -> str:
    """Build a WITH clause over the responses matching ``condition``.

    Defines ``responses``, their ``entries``, the ``current_entries`` of each slice's latest response
    with data, and the daily ``site_visits``.
    """
    return f"""
    WITH RECURSIVE responses AS (
        SELECT response_id, client, site_id, report, report_day AS date, doc, json_type(doc) AS shape,
               CASE WHEN doc IS NULL THEN 'invalid'
                    WHEN json_type(doc) = 'OBJECT' THEN if((doc ->> 'result') = 'error', 'error', 'data')
                    WHEN json_array_length(doc) > 0 THEN 'data'
                    ELSE 'empty' END AS state
        FROM (SELECT *, {try_parse_json("body")} AS doc FROM web_reports WHERE {condition})
    ), tree AS (
        SELECT response_id, n::VARCHAR AS path, 1 AS depth, NULL::VARCHAR AS sub_type,
               entry ->> 'label' AS root_label, entry
        FROM responses, unnest({elements("doc")}) WITH ORDINALITY AS listed(entry, n)
        UNION ALL
        SELECT response_id, path || '.' || n, depth + 1, entry ->> 'label', root_label, child
        FROM tree, unnest({elements("entry -> 'subtable'")}) WITH ORDINALITY AS listed(child, n)
    ), entries AS (
        SELECT *, entry ->> 'label' AS label, {whole_number("entry -> 'nb_visits'")} AS nb_visits
        FROM (FROM tree
              UNION ALL
              SELECT response_id, '1', 1, NULL, doc ->> 'label', doc FROM responses WHERE shape = 'OBJECT')
        JOIN responses USING (response_id)
    ), current_entries AS (
        FROM entries WHERE response_id IN (
            SELECT max(response_id) FROM responses WHERE state = 'data' GROUP BY client, site_id, report, date)
    ), site_visits AS (
        FROM entries WHERE report = 'visits' AND shape = 'OBJECT' AND state = 'data'
        QUALIFY row_number() OVER (PARTITION BY client, site_id, date ORDER BY response_id DESC) = 1
    )"""


def stored_slices_sql(condition: str) -> str:
    """Build the query for the expected per-slice summary after loading responses matching ``condition``."""
    return f"""{responses_cte(condition)}
    SELECT client, site_id, report, date, response_id, count(*) AS row_count,
           (sum(nb_visits) FILTER (depth = 1))::BIGINT AS nb_visits
    FROM current_entries GROUP BY ALL
    """


REPORT_DAYS = "(SELECT range::DATE AS date FROM range(DATE '2025-09-29', DATE '2025-10-15', INTERVAL 1 DAY))"

STREAM_REPORT_LOAD = stored_slices_sql("true")

WEB_REPORT_BACKFILL = stored_slices_sql(
    "report_day BETWEEN '2025-09-29' AND '2025-10-14'"
)

WEB_REPORT_DAY_LOAD = f"""{responses_cte("report_day = '2025-10-14'")}
SELECT client, site_id, report, date, label, sub_type, nb_visits FROM current_entries
"""

REPORT_TREE_FLATTEN = f"""{responses_cte()}
SELECT response_id, path, depth, label, sub_type, root_label, nb_visits FROM entries WHERE shape = 'ARRAY'
"""

REPORT_OBJECT_FLATTEN = f"""{responses_cte()}, nodes AS (
    SELECT response_id, NULL::VARCHAR AS name, doc AS node FROM responses WHERE shape = 'OBJECT' AND state = 'data'
    UNION ALL
    SELECT response_id, concat_ws('.', name, member.key), member.value
    FROM nodes, json_each(node) AS member WHERE json_type(node) = 'OBJECT'
)
SELECT response_id, lower(name) AS column_name, {number("node")} AS number_value,
       CASE WHEN json_type(node) IN ('VARCHAR', 'BOOLEAN', 'ARRAY') THEN node ->> '$' END AS text_value
FROM nodes WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
"""

CAMPAIGN_COLUMNS = f"""{responses_cte("starts_with(report, 'campaign_')")}
SELECT response_id, path::INT AS position,
       entry ->> 'MarketingCampaignsReporting_CampaignName' AS campaign_name,
       entry ->> 'MarketingCampaignsReporting_CombinedKeywordContent' AS campaign_content,
       if(pieces IS NULL, entry ->> 'MarketingCampaignsReporting_CampaignSource', pieces[1]) AS campaign_source,
       if(pieces IS NULL, entry ->> 'MarketingCampaignsReporting_CampaignMedium', pieces[2]) AS campaign_medium,
       nb_visits
FROM (SELECT *, string_split(entry ->> 'MarketingCampaignsReporting_CampaignSourceMedium', ' - ') AS pieces
      FROM entries WHERE shape = 'ARRAY' AND depth = 1)
"""

_COLUMN_TYPE = """CASE WHEN list_has_all(['BIGINT', 'UBIGINT'], {0}) THEN 'INTEGER'
                       WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], {0}) THEN 'FLOAT'
                       WHEN {0} = ['BOOLEAN'] THEN 'BOOLEAN' ELSE 'TEXT' END"""

REPORT_SCHEMA_EVOLUTION = f"""{responses_cte()}, members AS (
    SELECT report, date, lower(member.key) AS column_name, member.type,
           min(date) OVER (PARTITION BY report, lower(member.key)) AS first_day
    FROM entries, json_each(entry) AS member
    WHERE shape = 'ARRAY' AND json_type(entry) = 'OBJECT' AND member.type != 'NULL'
      AND member.key NOT IN ('subtable', 'goals')
)
SELECT report, column_name, first_day, {_COLUMN_TYPE.format("first_types")} AS first_type,
       {_COLUMN_TYPE.format("all_types")} AS final_type, cells
FROM (SELECT report, column_name, first_day, list(DISTINCT type) FILTER (date = first_day) AS first_types,
             list(DISTINCT type) AS all_types, count(*) AS cells
      FROM members GROUP BY ALL)
"""

_LAST_RESPONSES = """(
    SELECT *, count(*) OVER slice AS responses FROM responses
    WINDOW slice AS (PARTITION BY client, site_id, report, date)
    QUALIFY response_id = max(response_id) OVER slice
)"""

REPORT_DAY_COVERAGE = f"""{responses_cte()}
SELECT client, site_id, report, date, coalesce(responses, 0) AS responses, coalesce(state, 'missing') AS state,
       CASE WHEN state = 'error' THEN doc ->> 'message' END AS message
FROM (FROM (SELECT DISTINCT client, site_id, report FROM responses), {REPORT_DAYS})
LEFT JOIN {_LAST_RESPONSES} USING (client, site_id, report, date)
"""

REPORT_CATALOGUE_GAPS = f"""{responses_cte()}, days AS (
    SELECT client, site_id, report, date, state,
           count(*) FILTER (state IN ('data', 'empty'))
               OVER (PARTITION BY client, site_id, report ORDER BY date) AS good_days_so_far
    FROM (FROM (SELECT DISTINCT client, site_id, unnest({list(REPORTS)}) AS report FROM responses), {REPORT_DAYS})
    LEFT JOIN {_LAST_RESPONSES} USING (client, site_id, report, date)
)
SELECT client, site_id, report, min(date) AS first_day, max(date) AS last_day,
       count(*) - count(state) AS missing_days, count(state) AS failed_days
FROM days WHERE state IS NULL OR state IN ('invalid', 'error')
GROUP BY client, site_id, report, good_days_so_far
"""

WEEKLY_VISIT_CHANGE = f"""{responses_cte("report = 'visits'")}, weeks AS (
    SELECT client, date_trunc('week', date)::DATE AS week_start, sum(nb_visits)::BIGINT AS visits,
           count(DISTINCT date) AS days
    FROM site_visits WHERE nb_visits IS NOT NULL GROUP BY ALL
)
SELECT this.*, earlier.visits AS previous_visits,
       (this.visits - earlier.visits) / nullif(earlier.visits, 0) AS change
FROM weeks AS this
LEFT JOIN weeks AS earlier ON earlier.client = this.client AND earlier.week_start = this.week_start - 7
"""
