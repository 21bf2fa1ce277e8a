WITH {{domain/terms}},
as_text AS (
    SELECT 'users' AS dataset, COLUMNS(*)::VARCHAR FROM checked_users
    UNION ALL BY NAME
    SELECT 'videos' AS dataset, COLUMNS(*)::VARCHAR FROM checked_videos
    UNION ALL BY NAME
    SELECT 'events' AS dataset, COLUMNS(*)::VARCHAR FROM checked_events
),
failures AS (
    SELECT dataset, rule, value, count(*) AS rows_failed
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR rule IN (* EXCLUDE (dataset, failed_rules)))
    WHERE list_contains(string_split(failed_rules, ','), rule)
    GROUP BY ALL
)
SELECT dataset, rule,
    row_number() OVER (
        PARTITION BY dataset, rule ORDER BY rows_failed DESC, value NULLS FIRST)::INTEGER AS rank,
    value, rows_failed
FROM failures
QUALIFY rank <= 5
