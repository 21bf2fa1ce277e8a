WITH {{domain/terms}},
related AS (
    SELECT a.video_id, b.video_id AS other_video_id, count(*) AS shared_likers
    FROM liker_pairs a JOIN liker_pairs b ON a.user_id = b.user_id AND a.video_id <> b.video_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT video_id,
    row_number() OVER (
        PARTITION BY video_id ORDER BY shared_likers DESC, other_video_id)::INTEGER AS rank,
    other_video_id, shared_likers
FROM related
QUALIFY rank <= 5
