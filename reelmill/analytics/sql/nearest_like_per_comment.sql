WITH {{domain/terms}}
SELECT user_id, video_id, c.timestamp AS comment_time, l.timestamp AS like_time,
    l.timestamp - c.timestamp AS time_diff
FROM comment_rows c LEFT JOIN like_rows l USING (user_id, video_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id, video_id, comment_time ORDER BY abs(time_diff), like_time) = 1
