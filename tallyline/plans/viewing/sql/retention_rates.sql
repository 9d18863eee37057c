SELECT cohort_date,
       count(DISTINCT user_id) AS cohort_size,
       count(*) FILTER (day_number = 1) AS retained_d1,
       count(*) FILTER (day_number = 7) AS retained_d7,
       retained_d1 / cohort_size AS retention_d1,
       retained_d7 / cohort_size AS retention_d7
FROM {{cohort_activity}}
GROUP BY cohort_date
