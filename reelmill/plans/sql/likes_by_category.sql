WITH {{domain/terms}}
SELECT s.tag AS category, count(*) AS count
FROM distinct_likes l
JOIN tag_event_rows e ON e.video_id = l.video_id AND e.timestamp < l.timestamp
JOIN second_tags s ON s.video_id = e.video_id AND s.timestamp = e.timestamp
GROUP BY s.tag
