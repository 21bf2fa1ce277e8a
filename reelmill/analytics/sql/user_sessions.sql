WITH {{domain/terms}},
gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS gap
    FROM valid_events
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit
    FROM gaps
)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
    count(*) AS events, count(*) FILTER (event = 'like') AS likes,
    count(*) FILTER (event = 'commented') AS comments, count(DISTINCT video_id) AS videos
FROM numbered
GROUP BY user_id, visit
