-- Users of each first day who are active on later days.
WITH days AS (SELECT DISTINCT user_id, CAST(date AS DATE) AS date FROM user_visit_action),
     first AS (SELECT user_id, min(date) AS cohort_date FROM days GROUP BY 1),
     sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM first GROUP BY 1)
SELECT cohort_date, CAST(date - cohort_date AS INTEGER) AS day_number, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM days JOIN first USING (user_id) JOIN sizes USING (cohort_date) GROUP BY 1, 2
