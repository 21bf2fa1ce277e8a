WITH {{domain/terms}},
edits AS (
    SELECT video_id, tag, timestamp, bool_and(event <> 'remove_tags') AS carried
    FROM tag_mentions
    GROUP BY ALL
),
turns AS (
    FROM edits
    QUALIFY carried <> lag(carried, 1, false) OVER (PARTITION BY video_id, tag ORDER BY timestamp)
)
SELECT video_id, tag, timestamp AS added_at,
    lead(timestamp) OVER (PARTITION BY video_id, tag ORDER BY timestamp) AS removed_at
FROM turns
QUALIFY carried
