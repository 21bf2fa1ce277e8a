WITH {{domain/terms}},
owned AS (
    SELECT creator_id, id AS video_id, min(private) AS private FROM valid_videos GROUP BY 1, 2
),
best AS (
    SELECT creator_id, video_id AS top_video_id
    FROM owned JOIN like_rows USING (video_id)
    GROUP BY creator_id, video_id
    QUALIFY row_number() OVER (PARTITION BY creator_id ORDER BY count(*) DESC, video_id) = 1
)
SELECT creator_id, count(DISTINCT video_id) AS videos,
    count(DISTINCT video_id) FILTER (private = 0) AS public_videos,
    count(*) FILTER (event = 'like') AS likes,
    count(*) FILTER (event = 'commented') AS comments,
    count(DISTINCT user_id) FILTER (event IN ('like', 'commented') AND user_id <> creator_id)
        AS audience,
    top_video_id
FROM owned LEFT JOIN valid_events USING (video_id) LEFT JOIN best USING (creator_id)
GROUP BY creator_id, top_video_id
