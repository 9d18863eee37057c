SELECT *, event_time::DATE AS event_date
FROM movie_events
WHERE event_type IN ('VIEW_STARTED', 'VIEW_FINISHED')
  AND (SELECT max(event_time)::DATE FROM movie_events) - event_time::DATE BETWEEN 1 AND 13
