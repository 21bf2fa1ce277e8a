WITH {{domain/terms}},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS likers FROM liker_pairs QUALIFY likers >= 5
)
SELECT a.video_id AS video_a, b.video_id AS video_b, count(*) AS shared_likers,
    count(*) / (a.likers + b.likers - count(*)) AS similarity
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.video_id < b.video_id
GROUP BY a.video_id, b.video_id, a.likers, b.likers
HAVING similarity >= 0.5
