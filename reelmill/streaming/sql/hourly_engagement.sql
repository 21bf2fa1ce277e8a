WITH {{domain/terms}}
SELECT hour_start, video_id,
    count(*) FILTER (event = 'like' AND NOT late) AS likes,
    count(*) FILTER (event = 'commented' AND NOT late) AS comments,
    count(*) FILTER (late) AS late_events
FROM (
    SELECT *, timestamp // 3600 * 3600 AS hour_start, epoch(received_at) - hour_start > 7200 AS late
    FROM valid_events
    WHERE event IN ('like', 'commented')
)
GROUP BY hour_start, video_id
