WITH {{domain/terms}}
SELECT user_id, video_id, sum(l.timestamp - c.timestamp)::DOUBLE / count(*) AS avg_time_diff
FROM like_rows l JOIN comment_rows c USING (user_id, video_id)
GROUP BY user_id, video_id
