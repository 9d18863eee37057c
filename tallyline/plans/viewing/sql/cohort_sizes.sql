SELECT cohort_date, count(*) AS cohort_size FROM {{first_views}} GROUP BY cohort_date
