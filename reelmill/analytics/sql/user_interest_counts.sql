WITH {{domain/terms}},
sized AS (SELECT *, count(*) OVER (PARTITION BY country) AS residents FROM current_users),
declared AS (
    SELECT DISTINCT id, country, subscription, residents,
        unnest(string_split(categories, ';')) AS category
    FROM sized
)
SELECT country, category, count(*) AS users, count(*) FILTER (subscription = '1') AS subscribers,
    count(*) / residents AS share
FROM declared
WHERE category <> ''
GROUP BY country, category, residents
