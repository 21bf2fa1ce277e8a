WITH {{domain/terms}},
counted AS (
    SELECT country, video_id, count(*) AS likes
    FROM like_rows JOIN current_users ON id = user_id
    WHERE video_id IN (SELECT id FROM valid_videos WHERE private = 0)
    GROUP BY ALL
)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY likes DESC, video_id)::INTEGER AS rank,
    video_id, likes
FROM counted
QUALIFY rank <= 5
