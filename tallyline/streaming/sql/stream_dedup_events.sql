SELECT DISTINCT *, event_time::DATE AS event_date FROM movie_events
