WITH once AS (SELECT DISTINCT * FROM movie_events),
streaks AS (
    SELECT user_id, count(*) AS days
    FROM (
        SELECT user_id, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS streak
        FROM (SELECT DISTINCT user_id, event_time::DATE AS day FROM once)
    )
    GROUP BY user_id, streak
),
devices AS (SELECT user_id, device_type, count(*) AS uses FROM once GROUP BY ALL)
SELECT user_id,
       min(event_time::DATE) FILTER (event_type = 'VIEW_STARTED') AS first_view_date,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       count(DISTINCT event_time::DATE)::INTEGER AS active_days,
       (SELECT max(days)::INTEGER FROM streaks WHERE streaks.user_id = once.user_id) AS longest_streak,
       count(*) FILTER (event_type = 'VIEW_STARTED') AS starts,
       count(*) FILTER (event_type = 'VIEW_FINISHED') AS finishes,
       count(*) FILTER (event_type = 'LIKED') AS likes,
       count(*) FILTER (event_type = 'SEARCHED') AS searches,
       count(DISTINCT movie_id) FILTER (event_type = 'VIEW_STARTED') AS movies_started,
       (SELECT first(device_type ORDER BY uses DESC, device_type) FROM devices WHERE devices.user_id = once.user_id)
           AS main_device
FROM once
GROUP BY user_id
