WITH {{domain/terms}},
events_once AS (
    SELECT DISTINCT user_id, video_id, event, timestamp, tags, comment FROM valid_events
),
videos_once AS (
    SELECT DISTINCT ON (id, private) id, name, url, creation_timestamp, creator_id, private
    FROM valid_videos
)
FROM (
    WITH video_events AS (FROM events_once), video_rows AS (FROM videos_once)
    FROM ({{build_datamarts}})
)
