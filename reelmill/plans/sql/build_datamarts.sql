SELECT 'top_liked_videos' AS mart, video_id::VARCHAR AS item, 'count' AS measure,
    count::DOUBLE AS value
FROM ({{top_liked_videos}})
UNION ALL
SELECT 'average_like_comment_time_difference', user_id || ':' || video_id, 'avg_time_diff',
    avg_time_diff
FROM ({{average_like_comment_time_difference}})
UNION ALL
SELECT 'user_stats', user_id::VARCHAR, unnest(['likes_count', 'comments_count']),
    unnest([likes_count, comments_count])
FROM ({{user_stats}})
UNION ALL
SELECT 'likes_by_category', category, 'count', count FROM ({{likes_by_category}})
