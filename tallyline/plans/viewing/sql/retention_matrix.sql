SELECT cohort_date, day_number, cohort_size, count(*) AS retained_users, count(*) / cohort_size AS retention_pct
FROM {{cohort_activity}} JOIN {{cohort_sizes}} USING (cohort_date)
GROUP BY cohort_date, day_number, cohort_size
