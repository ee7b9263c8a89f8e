"""DuckDB SQL equivalent of the moderation metrics query."""

MODERATION_OVERVIEW = """
SELECT client, date_trunc('month', created_at)::DATE AS month, count(*) AS accounts,
       count(*) - count(spam) AS unreviewed, count(*) FILTER (spam) AS spam_accounts,
       count(*) FILTER (spam AND NOT coalesce(blocked, false)) AS spam_unblocked,
       avg(spam_probability) AS mean_spam_probability,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_report_hours
FROM (SELECT *, CASE WHEN spam AND spam_reported_at >= created_at
                     THEN (epoch_us(spam_reported_at) - epoch_us(created_at)) // 3600000000 END AS delay
      FROM platform_users)
GROUP BY ALL
"""
