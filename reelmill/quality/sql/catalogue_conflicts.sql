WITH {{domain/terms}}
SELECT id AS video_id, count(*) AS listings, count(*) FILTER (private = 0) AS public_listings,
    concat_ws(',',
        if(count(DISTINCT name) > 1, 'name', NULL),
        if(count(DISTINCT url) > 1, 'url', NULL),
        if(count(DISTINCT creation_timestamp) > 1, 'creation_timestamp', NULL),
        if(count(DISTINCT creator_id) > 1, 'creator_id', NULL),
        if(count(DISTINCT private) > 1, 'private', NULL)) AS conflicting_fields
FROM valid_videos
GROUP BY id
HAVING conflicting_fields <> ''
