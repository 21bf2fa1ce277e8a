SELECT row_number() OVER (ORDER BY count DESC, video_id)::INTEGER AS rank, video_id, count
FROM ({{plans/top_liked_videos}})
