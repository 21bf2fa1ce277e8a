WITH {{domain/terms}},
weeks AS (SELECT tag, week_start, count(*) AS likes FROM like_tags GROUP BY ALL)
SELECT w.*, coalesce(p.likes, 0) AS previous_likes, w.likes / p.likes AS growth
FROM weeks w LEFT JOIN weeks p ON p.tag = w.tag AND p.week_start = w.week_start - 604800
