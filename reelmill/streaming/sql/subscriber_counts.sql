WITH {{domain/terms}}
SELECT country, subscription, count(*) AS users FROM current_users GROUP BY ALL
