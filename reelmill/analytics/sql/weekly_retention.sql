WITH {{domain/terms}},
firsts AS (SELECT user_id, min(week_start) AS cohort_start FROM valid_events GROUP BY user_id),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_start) AS cohort_size FROM firsts)
SELECT cohort_start, ((week_start::HUGEINT - cohort_start) // 604800)::BIGINT AS week_offset,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM valid_events JOIN cohorts USING (user_id)
GROUP BY cohort_start, week_offset, cohort_size
