WITH {{domain/terms}},
sized AS (SELECT *, count(*) OVER (PARTITION BY tag) AS carriers FROM final_tags),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos,
        a.carriers AS videos_a, b.carriers AS videos_b
    FROM sized a JOIN sized b ON a.video_id = b.video_id AND a.tag < b.tag
    GROUP BY ALL
)
SELECT *,
    videos * (SELECT count(DISTINCT video_id) FROM final_tags) / (videos_a * videos_b) AS lift
FROM pairs
