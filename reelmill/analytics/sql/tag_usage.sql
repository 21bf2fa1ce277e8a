WITH {{domain/terms}}
SELECT tag,
    count(*) FILTER (event = 'created') AS created_events,
    count(*) FILTER (event = 'add_tags') AS add_events,
    count(*) FILTER (event = 'remove_tags') AS remove_events,
    count(DISTINCT video_id) AS videos_mentioned,
    (SELECT count(*) FROM final_tags f WHERE f.tag = m.tag) AS videos_now
FROM tag_mentions m
GROUP BY tag
