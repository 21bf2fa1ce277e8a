WITH RECURSIVE {{domain/terms}},
-- Each step keeps the connections whose two ends have at least five, until none is lost.
steps(user_id, video_id, settled) AS (
    SELECT user_id, video_id, false FROM liker_pairs
    UNION ALL
    SELECT user_id, video_id, bool_and(stays) OVER ()
    FROM (
        SELECT user_id, video_id,
            least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY video_id)) >= 5
                AS stays
        FROM steps
        WHERE NOT settled
    )
    QUALIFY stays
)
SELECT 'user' AS kind, user_id AS id, count(*) AS connections FROM steps WHERE settled GROUP BY ALL
UNION ALL
SELECT 'video', video_id, count(*) FROM steps WHERE settled GROUP BY ALL
