"""DuckDB SQL equivalents of the cross-tenant queries and jobs."""

from civiclake.plans.web.duckdb_sql import REPORT_DAYS, responses_cte

_USERS = "(FROM platform_users WHERE NOT coalesce(spam, false))"


def _records_of_kind_sql(kind: str) -> str:
    return f"(FROM platform_records WHERE kind = '{kind}')"


def _join_component_sql(alias: str) -> str:
    return f"JOIN {_records_of_kind_sql('component')} AS c ON c.client = {alias}.client AND c.id = {alias}.component_id"


def _participations_per_user_sql(condition: str) -> str:
    return f"""
    SELECT u.client, u.id AS user_id, count(p.participation_id) AS participations_count
    FROM {_USERS} AS u JOIN participations AS p ON p.client = u.client AND p.user_id = u.id
    WHERE {condition} GROUP BY ALL
    """


def _authors_sql(kind: str, id_col: str, count_col: str) -> str:
    return f"""
    SELECT u.client, u.id AS {id_col}, u.name, u.email, u.extended_data, count(*) AS {count_col}
    FROM {_USERS} AS u JOIN {_records_of_kind_sql(kind)} AS r ON r.client = u.client AND r.author_id = u.id
    GROUP BY ALL ORDER BY u.client, {count_col} DESC, {id_col}
    """


AGGREGATE_BY_ALL_USERS = (
    "SELECT * EXCLUDE (name, extended_data) RENAME (id AS user_id) FROM platform_users"
)

AGGREGATE_BY_USERS = f"""
SELECT * EXCLUDE (name, extended_data, spam, spam_reported_at, spam_probability) RENAME (id AS user_id) FROM {_USERS}
"""

AGGREGATE_BY_USERS_GROWTH = f"""
WITH totals AS (
    SELECT DISTINCT client, month, count(*) OVER upto AS user_count, dense_rank() OVER upto AS place
    FROM (SELECT client, date_trunc('month', created_at)::TIMESTAMP AS month FROM {_USERS})
    WHERE month IS NOT NULL WINDOW upto AS (PARTITION BY client ORDER BY month)
)
SELECT this.client, this.month AS created_at, this.user_count, earlier.user_count AS user_count_12_months_ago
FROM totals AS this LEFT JOIN totals AS earlier ON earlier.client = this.client AND earlier.place = this.place - 12
WHERE this.month >= '2025-10-01'
"""

AGGREGATE_BY_BUDGETS = f"""
SELECT p.client, p.id AS budgets_project_id, p.title, p.project_amount, p.is_selected, p.budget_id, p.budget_title,
       p.categories, p.url AS project_url, c.ps_title
FROM {_records_of_kind_sql("budget_project")} AS p {_join_component_sql("p")}
"""

AGGREGATE_BY_BUDGETS_BUDGETS = f"""
SELECT b.client, b.id AS budget_id, b.title, b.component_id, b.total_budget, c.ps_title
FROM {_records_of_kind_sql("budget")} AS b {_join_component_sql("b")}
"""

AGGREGATE_BY_PARTICIPATIONS = f"""
SELECT p.client, p.participation_type, c.component_name, c.ps_title,
       count(p.participation_id) AS participation_count, count(DISTINCT p.user_id) AS participating_user_count
FROM participations AS p {_join_component_sql("p")} GROUP BY ALL
"""

AGGREGATE_BY_PARTICIPATION_DATE = """
SELECT p.client, p.participation_date::DATE AS participation_date, count(p.participation_id) AS participation_count
FROM participations AS p GROUP BY 1, 2
"""

AGGREGATE_BY_PARTICIPATING_USERS = _participations_per_user_sql("true")

AGGREGATE_BY_AUTHORING_USERS = _participations_per_user_sql(
    "p.participation_type IN ('Proposals::Proposal', 'Comments::Comment')"
)

AGGREGATE_BY_PROPOSAL_AUTHORING_USERS = _authors_sql(
    "proposal", "first_author_id", "proposals_count"
)

AGGREGATE_BY_COMMENT_AUTHORING_USERS = _authors_sql(
    "comment", "author_id", "comments_count"
)

AGGREGATE_BY_PROCESSES = f"""
SELECT p.client, p.id AS ps_id, p.title, p.subtitle, p.published_at FROM {_records_of_kind_sql("process")} AS p
"""

AGGREGATE_BY_COMPONENTS = f"""
SELECT c.client, c.id AS component_id, c.manifest_name, c.component_name, c.published_at, c.ps_title, c.ps_subtitle,
       c.ps_type
FROM {_records_of_kind_sql("component")} AS c
"""

AGGREGATE_BY_PARTICIPATORY_SPACES = f"""
SELECT client, space_type AS type, id, title, slug, published_at FROM {_records_of_kind_sql("process")}
UNION ALL SELECT client, 'assembly', id, title, slug, published_at FROM {_records_of_kind_sql("assembly")}
UNION ALL SELECT DISTINCT client, 'initiatives', 0, 'N/A', 'N/A', NULL::TIMESTAMP FROM {_records_of_kind_sql("initiative")}
"""

AGGREGATE_BY_FORM_ANSWERERS_STATUS = f"""
SELECT a.client, a.questionnaire_id, a.user_id IS NOT NULL AS registered_answerer,
       count(DISTINCT to_json([a.session_token, a.user_id::VARCHAR])) AS count, f.title AS questionnaire_title,
       c.component_name, c.ps_title, c.published_at AS component_published_at
FROM form_answers AS a
JOIN {_records_of_kind_sql("form")} AS f ON f.client = a.client AND f.id = a.questionnaire_id {_join_component_sql("a")}
GROUP BY ALL ORDER BY a.client, a.questionnaire_id
"""

AGGREGATE_BY_REFERRERS = f"""{responses_cte("report = 'referrers'")}
SELECT client, date, sub_type, sum(nb_visits)::BIGINT AS nb_visits FROM current_entries GROUP BY ALL
"""

AGGREGATE_BY_INITIATIVES = f"SELECT client, id, created_at, parsed_state FROM {_records_of_kind_sql('initiative')}"

AGGREGATE_BY_COUNTRY_OF_VISIT = f"""{responses_cte("report = 'users_country'")}
SELECT client, date, entry ->> 'code' AS code, nb_visits FROM current_entries
"""

_CROSS_TENANT_ROWS = " UNION ALL ".join(
    f"SELECT '{name.lower()}' AS table_name, t.client, count(q.client) AS row_count "
    f"FROM tenants AS t LEFT JOIN ({statement}) AS q ON q.client = t.client GROUP BY t.client"
    for name, statement in list(globals().items())
    if name.startswith("AGGREGATE_BY_")
)
CROSSCLIENT_REFRESH = (
    f"SELECT table_name, client, row_count FROM ({_CROSS_TENANT_ROWS})"
)

NIGHTLY_TENANT_RUN = f"""{responses_cte("report_day = '2025-10-14'")}, units AS (
    SELECT client, 'web_reports' AS stage, arg_max(state, response_id) AS state
    FROM responses GROUP BY client, site_id, report
    UNION ALL
    SELECT client, 'questionnaires', if(EXISTS (
        FROM form_answers AS a
        WHERE a.client = q.client AND a.questionnaire_id = q.id AND a.question_type = 'single_option'), 'data', 'error')
    FROM (SELECT DISTINCT client, unnest(questionnaire_ids) AS id FROM tenants) AS q WHERE id IS NOT NULL
)
SELECT client, stage, if(bool_or(state IN ('error', 'invalid')), 'failed', 'done') AS status,
       count(*) FILTER (state = 'data') AS loaded_units, count(*) FILTER (state = 'empty') AS empty_units,
       count(*) FILTER (state IN ('error', 'invalid')) AS failed_units
FROM (SELECT client, unnest(['web_reports', 'questionnaires']) AS stage FROM tenants)
LEFT JOIN units USING (client, stage) GROUP BY client, stage
"""

TOP_AUTHORS = f"""
SELECT client, kind, (row_number() OVER (PARTITION BY client, kind ORDER BY authored DESC, author_id))::INT AS rank,
       author_id, name, authored
FROM (SELECT u.client, r.kind, r.author_id, u.name, count(*) AS authored
      FROM {_USERS} AS u JOIN platform_records AS r ON r.client = u.client AND r.author_id = u.id
      WHERE r.kind IN ('proposal', 'comment') GROUP BY ALL)
QUALIFY rank <= 10
"""

USERS_GROWTH_CALENDAR = f"""
WITH signups AS (
    SELECT client, date_trunc('month', created_at)::DATE AS joined FROM {_USERS} WHERE created_at < '2025-11-01'
), calendar AS (
    SELECT client, unnest(generate_series(min(joined), DATE '2025-10-01', INTERVAL 1 MONTH))::DATE AS month
    FROM signups GROUP BY client
)
SELECT client, month, count(*) FILTER (joined = month) AS new_users, count(*) FILTER (joined <= month) AS user_count,
       nullif(count(*) FILTER (joined <= month - INTERVAL 1 YEAR), 0) AS user_count_12_months_ago
FROM calendar JOIN signups USING (client) GROUP BY ALL
"""

PARTICIPATION_DEMOGRAPHICS = f"""
SELECT u.client, u.gender,
       CASE WHEN u.date_of_birth <= '2025-10-15'
            THEN ((20251015 - strftime(u.date_of_birth, '%Y%m%d')::INT) // 100000 * 10)::INT END AS age_group,
       count(DISTINCT u.id) AS users, count(DISTINCT p.user_id) AS participants,
       count(p.participation_id) AS participations
FROM {_USERS} AS u LEFT JOIN participations AS p ON p.client = u.client AND p.user_id = u.id GROUP BY ALL
"""

TENANT_SCORECARD = f"""
SELECT *, participants / nullif(users, 0) AS participation_rate FROM (
    SELECT client,
        (SELECT count(*) FROM {_USERS} AS u WHERE u.client = t.client) AS users,
        (SELECT count(*) FROM ({AGGREGATE_BY_PARTICIPATING_USERS}) AS u WHERE u.client = t.client) AS participants,
        (SELECT count(participation_id) FROM participations AS p WHERE p.client = t.client) AS participations,
        (SELECT count(*) FROM {_records_of_kind_sql("proposal")} AS r WHERE r.client = t.client) AS proposals,
        (SELECT count(*) FROM {_records_of_kind_sql("comment")} AS r WHERE r.client = t.client) AS comments,
        (SELECT count(DISTINCT (questionnaire_id, session_token)) FROM form_answers AS a
         WHERE a.client = t.client AND session_token IS NOT NULL) AS respondents
    FROM tenants AS t)
"""

VISITS_AND_PARTICIPATION = f"""{responses_cte("report = 'visits'")}
SELECT *, participations / nullif(visits, 0) AS participations_per_visit FROM (
    SELECT client, date,
        (SELECT sum(nb_visits)::BIGINT FROM site_visits AS v WHERE v.client = t.client AND v.date = d.date) AS visits,
        (SELECT count(*) FROM {_USERS} AS u WHERE u.client = t.client AND u.created_at::DATE = d.date) AS signups,
        (SELECT count(participation_id) FROM participations AS p
         WHERE p.client = t.client AND p.participation_date::DATE = d.date) AS participations
    FROM tenants AS t, {REPORT_DAYS} AS d)
"""

BUDGET_ALLOCATION = f"""
SELECT *, total_budget - selected_amount AS remaining FROM (
    SELECT b.client, b.id AS budget_id, c.ps_title, b.total_budget, count(p.id) AS projects,
           count(*) FILTER (p.is_selected) AS selected_projects,
           coalesce(sum(p.project_amount), 0)::BIGINT AS requested_amount,
           coalesce(sum(p.project_amount) FILTER (p.is_selected), 0)::BIGINT AS selected_amount
    FROM {_records_of_kind_sql("budget")} AS b
    LEFT JOIN {_records_of_kind_sql("budget_project")} AS p ON p.client = b.client AND p.budget_id = b.id
    LEFT {_join_component_sql("b")} GROUP BY ALL)
"""

EXACT_PARTICIPANTS = """
WITH acts AS (
    SELECT client, user_id, date_trunc('month', participation_date)::DATE AS acted FROM participations
    WHERE user_id IS NOT NULL AND participation_date IS NOT NULL
)
SELECT client, month, count(*) FILTER (acted = month) AS participation_rows,
       count(DISTINCT user_id) FILTER (acted = month) AS monthly_participants,
       count(DISTINCT user_id) FILTER (acted <= month) AS participants_to_date
FROM (SELECT DISTINCT client, acted AS month FROM acts) JOIN acts USING (client) GROUP BY ALL
"""

TENANT_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT s.client, '{name}' AS reference, count(*) AS source_rows, count(*) - count(s.{column}) AS null_rows,
           count(s.{column}) - count(t.id) AS dangling_rows,
           count(DISTINCT s.{column}) - count(DISTINCT t.id) AS dangling_ids
    FROM {source} AS s LEFT JOIN {target} AS t ON t.client = s.client AND t.id = s.{column} GROUP BY s.client
    """
    for name, source, column, target in [
        ("participation_user", "participations", "user_id", "platform_users"),
        (
            "proposal_author",
            _records_of_kind_sql("proposal"),
            "author_id",
            "platform_users",
        ),
        (
            "comment_author",
            _records_of_kind_sql("comment"),
            "author_id",
            "platform_users",
        ),
        (
            "participation_component",
            "participations",
            "component_id",
            _records_of_kind_sql("component"),
        ),
        (
            "answer_component",
            "form_answers",
            "component_id",
            _records_of_kind_sql("component"),
        ),
        (
            "project_component",
            _records_of_kind_sql("budget_project"),
            "component_id",
            _records_of_kind_sql("component"),
        ),
        (
            "answer_form",
            "form_answers",
            "questionnaire_id",
            _records_of_kind_sql("form"),
        ),
    ]
)

STREAM_PARTICIPATION_COUNTS = f"""
SELECT p.client, p.participation_date::DATE AS day, c.ps_title,
       count(p.participation_id) AS participation_count, count(DISTINCT p.user_id) AS participating_user_count
FROM participations AS p {_join_component_sql("p")} WHERE p.participation_date IS NOT NULL GROUP BY ALL
"""

PARTICIPANT_COHORTS = """
WITH members AS (
    SELECT client, user_id, date_trunc('month', min(participation_date))::DATE AS cohort
    FROM participations WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT client, cohort, date_trunc('month', participation_date)::DATE AS month, count(DISTINCT user_id) AS participants,
       count(DISTINCT user_id) / max(size) AS share_of_cohort
FROM participations
JOIN (SELECT *, count(*) OVER (PARTITION BY client, cohort) AS size FROM members) USING (client, user_id)
WHERE participation_date IS NOT NULL GROUP BY ALL
"""
