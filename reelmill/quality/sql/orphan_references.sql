WITH {{domain/terms}},
pointers AS (
    SELECT 'event_user' AS relation, 'users' AS target, user_id AS id FROM valid_events
    UNION ALL SELECT 'event_video', 'videos', video_id FROM valid_events
    UNION ALL SELECT 'video_creator', 'users', creator_id FROM valid_videos
),
targets AS (
    SELECT 'users' AS target, id, failed_rules FROM checked_users
    UNION ALL SELECT 'videos', id, failed_rules FROM checked_videos
)
SELECT relation, id AS missing_id, count(*) AS referring_rows,
    EXISTS (FROM targets t WHERE t.target = p.target AND t.id = p.id) AS was_rejected
FROM pointers p
ANTI JOIN (FROM targets WHERE failed_rules = '') USING (target, id)
GROUP BY relation, target, id
