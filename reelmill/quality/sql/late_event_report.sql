WITH {{domain/terms}}
SELECT arrival_day AS day_start, count(*) AS events,
    count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
    count(*) FILTER (delay < 0) AS from_future, max(delay) AS max_delay
FROM (
    SELECT epoch(received_at::DATE)::BIGINT AS arrival_day,
        floor(epoch(received_at))::BIGINT - timestamp AS delay
    FROM valid_events
)
GROUP BY arrival_day
