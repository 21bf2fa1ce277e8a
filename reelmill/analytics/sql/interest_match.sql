WITH {{domain/terms}},
matched AS (
    SELECT DISTINCT user_id, video_id, timestamp
    FROM like_tags JOIN current_users ON id = user_id
    WHERE tag <> '' AND list_contains(string_split(categories, ';'), tag)
),
counted AS (
    SELECT id AS user_id,
        (SELECT count(*) FROM distinct_likes l WHERE l.user_id = id) AS likes,
        (SELECT count(*) FROM matched m WHERE m.user_id = id) AS matched_likes
    FROM current_users
)
SELECT *, matched_likes / nullif(likes, 0) AS match_rate FROM counted
