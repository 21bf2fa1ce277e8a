WITH {{domain/terms}},
per_time AS (
    FROM valid_users QUALIFY row_number() OVER (PARTITION BY id, updated_epoch ORDER BY recency) = 1
)
SELECT coalesce(country, 'unknown') AS country, coalesce(subscription, 'unknown') AS subscription,
    event, count(*) AS events, count(DISTINCT user_id) AS users
FROM valid_events e
ASOF LEFT JOIN per_time p ON e.user_id = p.id AND e.timestamp >= p.updated_epoch
GROUP BY ALL
