WITH RECURSIVE {{domain/terms}},
links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM (SELECT DISTINCT id, lower(email) AS address FROM valid_users) a
    JOIN (SELECT DISTINCT id, lower(email) AS address FROM valid_users) b USING (address)
),
reach AS (
    FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
