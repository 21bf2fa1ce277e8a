WITH {{domain/terms}},
catalogue AS (
    SELECT id AS video_id, creator_id AS catalogue_creator, created_at AS catalogue_time
    FROM valid_videos
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, creator_id) = 1
),
logged AS (
    SELECT video_id, user_id AS log_creator, timestamp AS log_time
    FROM valid_events
    WHERE event = 'created'
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY timestamp, user_id) = 1
)
SELECT video_id,
    CASE WHEN catalogue_time IS NULL THEN 'not_in_catalogue'
         WHEN log_time IS NULL THEN 'not_in_log'
         WHEN catalogue_creator <> log_creator THEN 'creator_differs'
         WHEN catalogue_time <> log_time THEN 'time_differs' END AS issue,
    catalogue_creator, catalogue_time, log_creator, log_time
FROM catalogue FULL JOIN logged USING (video_id)
WHERE issue IS NOT NULL
