WITH {{domain/terms}}
SELECT video_id, count(*) AS count
FROM like_rows
GROUP BY video_id
ORDER BY count DESC, video_id
LIMIT 5
