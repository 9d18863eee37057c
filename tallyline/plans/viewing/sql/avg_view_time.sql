SELECT event_date, count(event_id) AS finishes, coalesce(avg(progress_seconds), 0) AS avg_view_time_seconds
FROM {{event_days}} LEFT JOIN movie_events ON event_time::DATE = event_date AND event_type = 'VIEW_FINISHED'
GROUP BY event_date
