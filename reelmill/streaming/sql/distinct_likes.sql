WITH {{domain/terms}}
SELECT user_id, video_id, timestamp FROM distinct_likes
