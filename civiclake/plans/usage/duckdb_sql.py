"""DuckDB reference SQL for the model-call queries and jobs."""

_MODEL = "coalesce(provider, 'openai') AS provider, coalesce(model, '') AS model"
_VERDICT = (
    "CASE WHEN json_valid(metadata) THEN upper(metadata ->> '$.output') END AS verdict"
)


def daily_usage_sql(condition: str) -> str:
    """Build the query that aggregates daily usage for calls matching ``condition``."""
    return f"""
    SELECT day, host, content_type, provider, model, count(*) AS calls,
           sum(ifnull(input_tokens, 0))::BIGINT AS sum_input_tokens,
           sum(ifnull(output_tokens, 0))::BIGINT AS sum_output_tokens, sum(ifnull(cost, 0)) AS sum_cost,
           list(latency_ms ORDER BY latency_ms NULLS LAST)[(95 * count(latency_ms) + 99) // 100] AS p95_latency_ms,
           count(*) FILTER (verdict = 'SPAM') AS spam_calls, count(*) FILTER (verdict = 'NOT_SPAM') AS not_spam_calls
    FROM (SELECT * REPLACE (ifnull(host, '') AS host, ifnull(content_type, '') AS content_type, {_MODEL}),
                 ts::DATE AS day, {_VERDICT}
          FROM model_calls WHERE {condition})
    GROUP BY ALL
    """


def _logged_calls_cte(first_month: str, end_month: str) -> str:
    """Build CTEs for the ``partitions`` in ``[first_month, end_month)`` and the ``logged`` calls."""
    return f"""
    WITH partitions AS (
        SELECT strftime(range, 'model_calls_%Y_%m') AS partition_name, range AS month
        FROM range(DATE '{first_month}', DATE '{end_month}', INTERVAL 1 MONTH)
        UNION ALL SELECT 'model_calls_default', NULL
    ), logged AS (
        SELECT *, if(ts >= '{first_month}' AND ts < '{end_month}', strftime(ts, 'model_calls_%Y_%m'),
                     'model_calls_default') AS partition_name
        FROM model_calls
    )"""


USAGE_DAILY_MAINTENANCE = daily_usage_sql("ts::DATE = '2025-10-14'")

USAGE_BACKFILL = daily_usage_sql("ts::DATE BETWEEN '2025-04-01' AND '2025-10-14'")

STREAM_DAILY_USAGE = daily_usage_sql("ts IS NOT NULL")

CALL_PARTITION_ROUTING = f"""{_logged_calls_cte("2025-10-01", "2026-02-01")}
SELECT partition_name, count(call_id) AS calls, count(DISTINCT host) AS hosts, min(ts) AS first_ts, max(ts) AS last_ts
FROM partitions LEFT JOIN logged USING (partition_name) GROUP BY ALL
"""

CALL_RETENTION = f"""{_logged_calls_cte("2025-02-01", "2026-02-01")}
SELECT *, if(dropped, 0, calls_before) AS calls_after FROM (
    SELECT partition_name, coalesce(month < '2025-04-01', false) AS dropped, count(call_id) AS calls_before
    FROM partitions LEFT JOIN logged USING (partition_name) GROUP BY ALL)
"""

STREAM_CALL_INGEST = f"""{_logged_calls_cte("2025-04-01", "2026-02-01")}
SELECT partition_name, host, count(*) AS calls, max(logged_at) AS last_logged_at FROM logged GROUP BY ALL
"""

USAGE_BY_NAMESPACE = """
SELECT date_trunc('month', ts)::DATE AS month, namespace, count(*) AS calls, count(DISTINCT host) AS hosts,
       sum(ifnull(cost, 0)) AS sum_cost
FROM model_calls
LEFT JOIN (SELECT spec.host AS host, metadata.namespace AS namespace FROM deployments WHERE spec.host != ''
           QUALIFY row_number() OVER (PARTITION BY spec.host ORDER BY polled_at DESC, seq DESC) = 1) USING (host)
WHERE ts IS NOT NULL GROUP BY ALL
"""

USAGE_LATENESS = """
SELECT month, days_late, count(*) AS calls, sum(ifnull(cost, 0)) AS sum_cost, max(share) AS share_logged
FROM (SELECT date_trunc('month', ts)::DATE AS month, greatest(logged_at::DATE - ts::DATE, 0)::INT AS days_late, cost,
             cume_dist() OVER (PARTITION BY month ORDER BY days_late) AS share
      FROM model_calls WHERE ts IS NOT NULL)
GROUP BY ALL
"""

STREAM_MODEL_HEALTH = f"""
SELECT date_trunc('hour', logged_at) AS hour, {_MODEL}, count(*) AS calls,
       count(*) FILTER (verdict = 'SPAM') AS spam_calls,
       count(*) FILTER (ifnull(verdict, '') NOT IN ('SPAM', 'NOT_SPAM')) AS unanswered_calls,
       max(latency_ms) AS max_latency_ms
FROM (SELECT *, {_VERDICT} FROM model_calls) GROUP BY 1, 2, 3
"""

SORTED_LATENCIES = f"""
SELECT date_trunc('month', ts)::DATE AS month, {_MODEL}, list(latency_ms ORDER BY latency_ms) AS latencies
FROM model_calls WHERE ts IS NOT NULL AND latency_ms IS NOT NULL GROUP BY 1, 2, 3
"""

CALL_COST_MODEL = f"""
WITH calls AS (
    SELECT {_MODEL}, input_tokens::HUGEINT AS x, output_tokens::HUGEINT AS y, cost FROM model_calls
    WHERE input_tokens IS NOT NULL AND output_tokens IS NOT NULL
), prices AS (
    SELECT provider, model, nullif(sum(x * x) * sum(y * y) - sum(x * y) * sum(x * y), 0) AS determinant,
           1e6 * (sum(x * cost) * sum(y * y) - sum(y * cost) * sum(x * y)) / determinant AS input_price,
           1e6 * (sum(y * cost) * sum(x * x) - sum(x * cost) * sum(x * y)) / determinant AS output_price
    FROM calls WHERE cost IS NOT NULL GROUP BY provider, model
)
SELECT provider, model, count(cost) AS priced_calls, count(*) - count(cost) AS unpriced_calls, input_price,
       output_price, sum((cost IS NULL)::INT * (input_price * x + output_price * y) / 1e6) AS missing_cost
FROM calls LEFT JOIN prices USING (provider, model) GROUP BY ALL
"""
