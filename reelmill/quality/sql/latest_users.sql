WITH {{domain/terms}}
SELECT id, fname, lname, email, country, subscription, categories, updated, updated_epoch
FROM current_users
