WITH {{domain/terms}},
windows AS (
    SELECT (timestamp // 21600 - unnest([0, 1, 2, 3])) * 21600 AS window_start, video_id
    FROM like_rows
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY likes DESC, video_id)::INTEGER AS rank,
    video_id, likes
FROM (SELECT window_start, video_id, count(*) AS likes FROM windows GROUP BY ALL)
QUALIFY rank <= 5
