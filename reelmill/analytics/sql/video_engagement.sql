WITH {{domain/terms}}
SELECT video_id, created_at,
    count(*) FILTER (event = 'like') AS likes,
    count(DISTINCT user_id) FILTER (event = 'like') AS likers,
    count(*) FILTER (event = 'commented') AS comments,
    count(DISTINCT user_id) FILTER (event = 'commented') AS commenters,
    min(timestamp - created_at) FILTER (event = 'like' AND timestamp >= created_at)
        AS seconds_to_first_like
FROM (SELECT id AS video_id, min(created_at) AS created_at FROM valid_videos GROUP BY id)
LEFT JOIN valid_events USING (video_id)
GROUP BY video_id, created_at
