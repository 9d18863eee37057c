SELECT event_date, count(DISTINCT user_id) AS dau
FROM {{event_days}} LEFT JOIN movie_events ON event_time::DATE = event_date
GROUP BY event_date
