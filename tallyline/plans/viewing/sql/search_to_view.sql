SELECT asked.event_id, asked.user_id, asked.event_time AS searched_at, started.movie_id,
       date_diff('second', asked.event_time, started.event_time)::INTEGER AS seconds_to_start
FROM (SELECT * FROM movie_events WHERE event_type = 'SEARCHED') AS asked
LEFT JOIN (SELECT * FROM movie_events WHERE event_type = 'VIEW_STARTED') AS started
       ON started.user_id = asked.user_id
      AND started.event_time BETWEEN asked.event_time AND asked.event_time + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY asked.event_id ORDER BY started.event_time, started.movie_id) = 1
