WITH {{domain/terms}},
per_time AS (
    SELECT *, [fname, lname, email, country, subscription, categories] AS profile
    FROM valid_users
    QUALIFY row_number() OVER (PARTITION BY id, updated_epoch ORDER BY recency) = 1
),
changed AS (
    FROM per_time
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY updated_epoch)
)
SELECT id, row_number() OVER in_order AS version_no,
    fname, lname, email, country, subscription, categories,
    updated_epoch AS valid_from, lead(updated_epoch) OVER in_order AS valid_to
FROM changed
WINDOW in_order AS (PARTITION BY id ORDER BY updated_epoch)
