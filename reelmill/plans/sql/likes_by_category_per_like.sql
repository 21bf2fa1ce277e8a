WITH {{domain/terms}}
SELECT tag AS category, count(*) AS count FROM like_tags GROUP BY tag
