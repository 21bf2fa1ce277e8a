WITH {{domain/terms}},
versions AS (
    SELECT id, updated_epoch, max(updated_epoch) OVER (PARTITION BY id) AS latest_epoch,
        [fname, lname, email, country, subscription, categories, updated] AS profile
    FROM valid_users
)
SELECT id, count(*) AS row_count, count(DISTINCT profile) AS distinct_rows, latest_epoch,
    count(*) FILTER (updated_epoch = latest_epoch) AS latest_rows,
    count(DISTINCT profile) FILTER (updated_epoch = latest_epoch) AS latest_distinct_rows
FROM versions
GROUP BY id, latest_epoch
HAVING count(*) > 1
