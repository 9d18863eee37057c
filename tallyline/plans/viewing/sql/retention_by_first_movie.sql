WITH firsts AS (
    SELECT user_id, min(event_time)::DATE AS cohort_date, first(movie_id ORDER BY event_time, movie_id) AS first_movie
    FROM movie_events
    WHERE event_type = 'VIEW_STARTED'
    GROUP BY user_id
)
SELECT first_movie AS movie_id,
       count(DISTINCT user_id) AS cohort_size,
       count(DISTINCT user_id) FILTER (event_time::DATE = cohort_date + 1) AS retained_d1,
       count(DISTINCT user_id) FILTER (event_time::DATE = cohort_date + 7) AS retained_d7,
       retained_d1 / cohort_size AS retention_d1,
       retained_d7 / cohort_size AS retention_d7
FROM firsts JOIN movie_events USING (user_id)
WHERE cohort_date <= (SELECT max(event_time)::DATE - 7 FROM movie_events)
GROUP BY first_movie
