WITH marked AS (
    SELECT *,
           coalesce(list_position(['VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', '', 'VIEW_FINISHED'], event_type), 4)
               AS step,
           event_time > lag(event_time) OVER (PARTITION BY user_id, session_id, movie_id ORDER BY event_time)
                        + INTERVAL 3 HOUR AS after_gap
    FROM (SELECT DISTINCT * FROM movie_events WHERE event_type != 'SEARCHED')
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id, session_id, movie_id ORDER BY event_time)
           AS playback_no
    FROM marked
)
SELECT user_id, session_id, movie_id,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) AS events,
       count(*) FILTER (event_type = 'VIEW_PAUSED') AS pauses,
       last(device_type ORDER BY event_time, step, event_id) AS device_type,
       last(progress_seconds ORDER BY event_time, step, event_id) AS last_progress,
       ['PLAYING', 'PAUSED', 'PLAYING', NULL, 'FINISHED'][last(step ORDER BY event_time, step) FILTER (step != 4)]
           AS state
FROM numbered
GROUP BY user_id, session_id, movie_id, playback_no
