WITH {{domain/terms}}
SELECT u.id AS user_id, fname, lname,
    count(*) FILTER (event = 'like') AS likes_count,
    count(*) FILTER (event = 'commented') AS comments_count
FROM current_users u
LEFT JOIN (valid_events e JOIN valid_videos v ON v.id = e.video_id AND v.private = 0)
    ON e.user_id = u.id
GROUP BY u.id, fname, lname
