-- Every day from the first event to the last.
SELECT CAST(unnest(generate_series(min(event_time::DATE), max(event_time::DATE), INTERVAL 1 DAY)) AS DATE) AS event_date
FROM movie_events
