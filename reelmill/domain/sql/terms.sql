-- The terms that the other statements share, over user_rows, video_rows and video_events.
timed_users AS (
    SELECT *,
        CASE WHEN regexp_full_match(updated, '\d\d\.\d\d\.\d{4}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND updated[7:10] <> '0000'
             THEN epoch(try_strptime(updated, '%d.%m.%YT%H:%M:%S'))::BIGINT END AS updated_epoch
    FROM user_rows
),
checked_users AS (
    SELECT *,
        concat_ws(',',
            if(id IS NOT NULL, NULL, 'id'),
            if(fname <> '', NULL, 'fname'),
            if(lname <> '', NULL, 'lname'),
            if(regexp_full_match(email, '[\w.-]+@[\w.-]+\.\w+'), NULL, 'email'),
            if(country IN ('US', 'CA', 'UK'), NULL, 'country'),
            if(subscription IN ('0', '1'), NULL, 'subscription'),
            if(updated_epoch IS NOT NULL, NULL, 'updated')) AS failed_rules
    FROM timed_users
),
valid_users AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY id
            ORDER BY updated_epoch DESC, fname DESC, lname DESC, email DESC, country DESC,
                subscription DESC, categories DESC NULLS LAST) AS recency
    FROM checked_users
    WHERE failed_rules = ''
),
current_users AS (FROM valid_users WHERE recency = 1),
timed_videos AS (
    SELECT *,
        try_cast(regexp_extract(creation_timestamp, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1)
            AS BIGINT) AS created_at
    FROM video_rows
),
checked_videos AS (
    SELECT *,
        concat_ws(',',
            if(id IS NOT NULL, NULL, 'id'),
            if(name <> '', NULL, 'name'),
            if(regexp_full_match(url, 'https://tube\.example/video\?v=[[:alnum:]]{4,}'),
                NULL, 'url'),
            if(created_at > 0, NULL, 'creation_timestamp'),
            if(creator_id IS NOT NULL, NULL, 'creator_id'),
            if(private IN (0, 1), NULL, 'private')) AS failed_rules
    FROM timed_videos
),
valid_videos AS (FROM checked_videos WHERE failed_rules = ''),
checked_events AS (
    SELECT *,
        concat_ws(',',
            if(user_id IS NOT NULL, NULL, 'user_id'),
            if(video_id IS NOT NULL, NULL, 'video_id'),
            if(event IN ('created', 'like', 'add_tags', 'remove_tags', 'commented'), NULL, 'event'),
            if(timestamp > 0, NULL, 'timestamp')) AS failed_rules
    FROM video_events
),
valid_events AS (
    SELECT *,
        timestamp // 86400 * 86400 AS day_start,
        ((timestamp // 86400 + 3) // 7 * 7 - 3) * 86400 AS week_start
    FROM checked_events
    WHERE failed_rules = ''
),
like_rows AS (FROM valid_events WHERE event = 'like'),
comment_rows AS (FROM valid_events WHERE event = 'commented'),
distinct_likes AS (SELECT DISTINCT user_id, video_id, timestamp, week_start FROM like_rows),
liker_pairs AS (SELECT DISTINCT user_id, video_id FROM like_rows),
tag_event_rows AS (FROM valid_events WHERE event IN ('created', 'add_tags', 'remove_tags')),
tag_mentions AS (
    SELECT video_id, timestamp, event, unnest(list_distinct(string_split(tags, ','))) AS tag,
        if(event = 'remove_tags', 0, timestamp) AS added,
        if(event = 'remove_tags', timestamp, 0) AS removed
    FROM tag_event_rows
),
-- The tags on a video at the end of each second in which it was edited.
second_tags AS (
    SELECT s.video_id, s.timestamp, m.tag
    FROM (SELECT DISTINCT video_id, timestamp FROM tag_event_rows) s
    JOIN tag_mentions m ON m.video_id = s.video_id AND m.timestamp <= s.timestamp
    GROUP BY ALL
    HAVING max(added) > max(removed)
),
-- The tags that each distinct like saw.
like_tags AS (
    SELECT l.user_id, l.video_id, l.timestamp, l.week_start, m.tag
    FROM distinct_likes l
    JOIN tag_mentions m ON m.video_id = l.video_id AND m.timestamp < l.timestamp
    GROUP BY ALL
    HAVING max(added) > max(removed)
),
final_tags AS (
    SELECT video_id, tag FROM tag_mentions GROUP BY ALL HAVING max(added) > max(removed)
)
