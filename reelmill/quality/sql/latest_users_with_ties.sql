WITH {{domain/terms}}
SELECT id, fname, lname, email, country, subscription, categories, updated
FROM valid_users
QUALIFY updated_epoch = max(updated_epoch) OVER (PARTITION BY id)
