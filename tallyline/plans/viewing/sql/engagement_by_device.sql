SELECT event_date,
       coalesce(device, 'ALL') AS device_type,
       count(DISTINCT user_id) AS users,
       count(*) AS events,
       count(*) FILTER (event_type = 'VIEW_STARTED') AS starts,
       count(*) FILTER (event_type = 'VIEW_FINISHED') AS finishes,
       coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0) AS avg_view_time_seconds,
       finishes / greatest(starts, 1) AS view_conversion
FROM (SELECT *, event_time::DATE AS event_date, device_type AS device FROM movie_events)
GROUP BY GROUPING SETS ((event_date, device), (event_date))
