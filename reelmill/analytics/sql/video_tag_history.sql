WITH {{domain/terms}}
SELECT video_id, timestamp, tag_events, count(tag) AS tag_count,
    string_agg(tag, ',' ORDER BY tag) AS tags
FROM (SELECT video_id, timestamp, count(*) AS tag_events FROM tag_event_rows GROUP BY ALL)
LEFT JOIN second_tags USING (video_id, timestamp)
GROUP BY ALL
