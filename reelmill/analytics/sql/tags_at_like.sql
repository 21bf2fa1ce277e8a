WITH {{domain/terms}},
seen AS (
    SELECT user_id, video_id, timestamp, count(*) AS tag_count,
        string_agg(tag, ',' ORDER BY tag) AS tags
    FROM like_tags
    GROUP BY ALL
)
SELECT user_id, video_id, timestamp,
    (SELECT count(*) FROM tag_event_rows e
     WHERE e.video_id = l.video_id AND e.timestamp < l.timestamp) AS earlier_tag_events,
    coalesce(tag_count, 0) AS tag_count, tags
FROM distinct_likes l LEFT JOIN seen USING (user_id, video_id, timestamp)
