WITH {{domain/terms}}
SELECT id, name, url, creation_timestamp, creator_id, private,
    failed_rules = '' AS is_valid, failed_rules
FROM checked_videos
