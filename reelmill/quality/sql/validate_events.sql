WITH {{domain/terms}}
SELECT user_id, video_id, event, timestamp, tags, comment,
    failed_rules = '' AS is_valid, failed_rules
FROM checked_events
