-- The result when no event is too late.
SELECT date_trunc('hour', event_time) AS hour_start, device_type, count(*) AS events,
       count(*) FILTER (event_type = 'VIEW_STARTED') AS starts,
       count(*) FILTER (event_type = 'VIEW_FINISHED') AS finishes
FROM movie_events
GROUP BY ALL
