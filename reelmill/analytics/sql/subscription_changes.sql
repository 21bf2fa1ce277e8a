WITH {{domain/terms}},
versions AS (
    FROM valid_users QUALIFY recency = min(recency) OVER (PARTITION BY id, updated_epoch)
),
switches AS (
    FROM versions
    QUALIFY subscription <> lag(subscription) OVER (PARTITION BY id ORDER BY updated_epoch)
)
SELECT (floor((updated_epoch / 86400 + 3) / 7)::BIGINT * 7 - 3) * 86400 AS week_start, country,
    count(*) FILTER (subscription = '1') AS started,
    count(*) FILTER (subscription = '0') AS cancelled
FROM switches
GROUP BY ALL
