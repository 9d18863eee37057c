WITH marked AS (
    SELECT *,
           list_position(['VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED'], event_type) AS step,
           event_time > lag(event_time) OVER (PARTITION BY user_id, session_id, movie_id ORDER BY event_time)
                        + INTERVAL 3 HOUR AS after_gap
    FROM (SELECT DISTINCT * FROM movie_events WHERE event_type != 'SEARCHED')
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id, session_id, movie_id ORDER BY event_time)
           AS playback_no
    FROM marked
),
spans AS (
    SELECT user_id, movie_id, event_type = 'VIEW_PAUSED' AS is_paused, event_time AS began,
           lead(event_time) OVER (PARTITION BY user_id, session_id, movie_id, playback_no
                                  ORDER BY event_time, step, event_id) AS ended
    FROM numbered WHERE step IS NOT NULL
    QUALIFY ended > began AND event_type != 'VIEW_FINISHED'
),
by_day AS (
    SELECT *, date_diff('second', greatest(began, midnight), least(ended, midnight + INTERVAL 1 DAY)) AS seconds
    FROM (SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight FROM spans)
)
SELECT midnight::DATE AS event_date, movie_id,
       sum(IF(is_paused, 0, seconds))::BIGINT AS played_seconds,
       sum(IF(is_paused, seconds, 0))::BIGINT AS paused_seconds,
       count(DISTINCT user_id) FILTER (NOT is_paused) AS viewers
FROM by_day GROUP BY 1, 2
