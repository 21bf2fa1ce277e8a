WITH {{domain/terms}},
rule_names AS (
    SELECT 'users' AS dataset,
        unnest(['id', 'fname', 'lname', 'email', 'country', 'subscription', 'updated']) AS rule
    UNION ALL
    SELECT 'videos', unnest(['id', 'name', 'url', 'creation_timestamp', 'creator_id', 'private'])
    UNION ALL
    SELECT 'events', unnest(['user_id', 'video_id', 'event', 'timestamp'])
),
verdicts AS (
    SELECT 'users' AS dataset, failed_rules FROM checked_users
    UNION ALL SELECT 'videos', failed_rules FROM checked_videos
    UNION ALL SELECT 'events', failed_rules FROM checked_events
)
SELECT dataset, rule, count(failed_rules) AS rows_checked,
    count(*) FILTER (failed_rules <> '') AS rows_invalid,
    count(*) FILTER (list_contains(string_split(failed_rules, ','), rule)) AS rows_failed,
    count(*) FILTER (failed_rules = rule) AS rows_failed_only
FROM rule_names LEFT JOIN verdicts USING (dataset)
GROUP BY dataset, rule
