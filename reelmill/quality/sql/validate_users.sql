WITH {{domain/terms}}
SELECT id, fname, lname, email, country, subscription, categories, updated,
    failed_rules = '' AS is_valid, failed_rules
FROM checked_users
