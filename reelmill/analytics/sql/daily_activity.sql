WITH {{domain/terms}}
SELECT day_start, coalesce(event, 'all') AS event, count(*) AS events,
    count(DISTINCT user_id) AS users, count(DISTINCT video_id) AS videos
FROM valid_events e
GROUP BY day_start, ROLLUP (e.event)
