WITH {{domain/terms}}
SELECT user_id, video_id, event, timestamp, tags, comment, count(*) AS copies,
    floor(epoch(min(received_at)))::BIGINT AS first_received
FROM valid_events
GROUP BY ALL
