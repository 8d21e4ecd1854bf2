-- Users of each first day who are active again on later days.
WITH days AS (SELECT DISTINCT user_id, "timestamp"::TIMESTAMP::DATE AS day FROM user_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS cohort_date FROM days GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date)
SELECT cohort_date, (day - cohort_date)::INT AS day_offset, cohort_size, count(*) AS active_users, count(*) / cohort_size AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY cohort_date, day, cohort_size
