WITH {{domain/terms}}
SELECT DISTINCT user_id, video_id, l.timestamp AS like_time, c.timestamp AS comment_time,
    l.timestamp - c.timestamp AS time_diff
FROM like_rows l JOIN comment_rows c USING (user_id, video_id)
WHERE abs(l.timestamp - c.timestamp) <= 3600
