"""DuckDB SQL equivalents of the platform queries and jobs."""

from civiclake.plans.duckdb_sql import epoch_timestamp, sheet_table_sql, stripped

DEPLOYMENT_FLATTEN = """
SELECT seq, polled_at, ifnull(metadata.namespace, '') AS namespace, ifnull(metadata.name, '') AS name,
       ifnull(spec.host, '') AS host, ifnull(readiness.status, 'Unknown') AS ready,
       ifnull(readiness.message, '') AS status_message,
       coalesce(nullif(status.version, ''), regexp_extract(spec.image, ':([^:]*)$', 1), '') AS version,
       ifnull(readiness.last_transition_time, '') AS last_transition_time,
       ifnull(string_split(string_split(spec.image, ':')[1], '/')[-1], '') AS image
FROM (SELECT *, [c FOR c IN status.conditions IF c.type = 'Ready'][-1] AS readiness FROM deployments)
"""

_COMPARISON_COLUMNS = ("namespace", "name", "host", "version", "image")
_CLEANED_COLUMNS = ", ".join(
    f"ifnull({stripped(name)}, '') AS {name}" for name in _COMPARISON_COLUMNS
)
_CELL_COLUMNS = ", ".join(
    f"cells ->> '{name}' AS {name}" for name in (*_COMPARISON_COLUMNS, "ready", "notes")
)

WITH_PLATFORMS = f"""
WITH polls AS (
    FROM (SELECT * REPLACE ({_CLEANED_COLUMNS}) FROM ({DEPLOYMENT_FLATTEN}))
    QUALIFY row_number() OVER (PARTITION BY polled_at, namespace, name ORDER BY seq DESC) = 1
), last_poll AS (
    FROM polls WHERE polled_at = (SELECT max(polled_at) FROM deployments)
), stored AS (
    FROM (SELECT * REPLACE ({_CLEANED_COLUMNS})
          FROM (SELECT seq, {_CELL_COLUMNS}, {epoch_timestamp("cells -> 'last_update'")}::DATE AS last_update
                FROM {sheet_table_sql("Platforms")}))
    QUALIFY row_number() OVER (PARTITION BY namespace, name ORDER BY seq DESC) = 1
)"""


def _history(initial_version: str) -> str:
    return f"""{WITH_PLATFORMS}
    SELECT namespace, name, date_trunc('minute', polled_at) AS update_date, ifnull(known, '') AS previous_version,
           version AS new_version, host, image, if(known != '', 'updated', 'new') AS change_type
    FROM (SELECT p.*, coalesce(lag(p.version) OVER (PARTITION BY namespace, name ORDER BY polled_at),
                               {initial_version}) AS known
          FROM polls AS p LEFT JOIN stored AS s USING (namespace, name))
    WHERE known IS DISTINCT FROM version
    QUALIFY row_number() OVER (
        PARTITION BY namespace, name, update_date, previous_version, new_version ORDER BY polled_at DESC) = 1
    """


VERSION_HISTORY = _history("s.version")

STREAM_VERSION_HISTORY = _history("NULL")

VERSION_CHANGES = f"""{WITH_PLATFORMS}
SELECT *, to_json(change)::VARCHAR AS payload FROM (
    SELECT namespace, name, p.host, ifnull(s.version, '') AS old_version, p.version AS new_version, p.ready,
           p.status_message AS status, p.last_transition_time, if(s.version != '', 'updated', 'new') AS change_type
    FROM last_poll AS p LEFT JOIN stored AS s USING (namespace, name) WHERE s.version IS DISTINCT FROM p.version
) AS change
"""

PLATFORM_INVENTORY_SYNC = f"""{WITH_PLATFORMS}
SELECT namespace, name, p.host, p.ready, p.version, p.image,
       ifnull(make_timestamp(epoch_us(try_cast(last_transition_time AS TIMESTAMPTZ)))::DATE, DATE '2025-10-15')
           AS last_update,
       s.notes,
       CASE WHEN s.version = p.version THEN NULL WHEN s.version != '' THEN 'updated' ELSE 'new' END AS change_type
FROM last_poll AS p LEFT JOIN stored AS s USING (namespace, name)
UNION ALL
SELECT namespace, name, host, ready, version, image, last_update, notes, NULL
FROM stored ANTI JOIN last_poll USING (namespace, name)
"""

PLATFORM_OUTAGES = f"""{WITH_PLATFORMS}
SELECT down.namespace, down.name, min(down.polled_at) AS down_since, up.polled_at AS recovered_at, count(*) AS polls,
       first(down.version ORDER BY down.polled_at) AS version
FROM (FROM polls WHERE ready != 'True') AS down
ASOF LEFT JOIN (FROM polls WHERE ready = 'True') AS up
    ON down.namespace = up.namespace AND down.name = up.name AND down.polled_at < up.polled_at
GROUP BY ALL
"""
