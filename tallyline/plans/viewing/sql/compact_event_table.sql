SELECT *, event_time::DATE AS event_date, count(*) AS copies FROM movie_events GROUP BY ALL
