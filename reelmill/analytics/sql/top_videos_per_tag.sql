WITH {{domain/terms}}
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY likes DESC, video_id)::INTEGER AS rank,
    video_id, likes
FROM (SELECT tag, video_id, count(*) AS likes FROM like_tags GROUP BY ALL)
QUALIFY rank <= 5
