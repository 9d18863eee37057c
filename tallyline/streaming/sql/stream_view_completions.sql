SELECT started.event_id, started.user_id, started.movie_id, started.event_time AS started_at,
       min(finished.event_time) AS finished_at,
       date_diff('second', started.event_time, min(finished.event_time))::INTEGER AS seconds_to_finish
FROM (SELECT * FROM movie_events WHERE event_type = 'VIEW_STARTED') AS started
LEFT JOIN (SELECT * FROM movie_events WHERE event_type = 'VIEW_FINISHED') AS finished
       ON finished.user_id = started.user_id
      AND finished.session_id = started.session_id
      AND finished.movie_id = started.movie_id
      AND finished.event_time BETWEEN started.event_time AND started.event_time + INTERVAL 6 HOUR
GROUP BY 1, 2, 3, 4
