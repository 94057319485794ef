-- Authors by the month of their first review, and how many of them wrote in each later month.
WITH r AS (
    SELECT user_id, date_trunc('month', try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS month FROM review
    WHERE try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND length(date) = 19),
author AS (SELECT user_id, min(month) AS cohort FROM r GROUP BY user_id),
size AS (SELECT cohort, count(*) AS cohort_size FROM author GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort,
       date_diff('month', cohort, month)::INT AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) AS active_authors,
       count(DISTINCT user_id) / any_value(cohort_size) AS retention
FROM r JOIN author USING (user_id) JOIN size USING (cohort) GROUP BY cohort, month
