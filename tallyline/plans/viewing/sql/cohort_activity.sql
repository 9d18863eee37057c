SELECT DISTINCT user_id, cohort_date, CAST(event_time::DATE - cohort_date AS INTEGER) AS day_number
FROM {{first_views}} JOIN movie_events USING (user_id)
WHERE event_time::DATE - cohort_date BETWEEN 0 AND 7
