WITH {{domain/terms}}
SELECT video_id, count(tag) AS tag_count, string_agg(tag, ',' ORDER BY tag) AS tags, last_edit
FROM (SELECT video_id, max(timestamp) AS last_edit FROM tag_event_rows GROUP BY video_id)
LEFT JOIN final_tags USING (video_id)
GROUP BY video_id, last_edit
