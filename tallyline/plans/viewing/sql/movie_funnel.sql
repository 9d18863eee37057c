WITH started AS (
    SELECT * FROM movie_events
    WHERE event_type != 'SEARCHED'
    QUALIFY event_time >= min(event_time) FILTER (event_type = 'VIEW_STARTED')
                          OVER (PARTITION BY user_id, session_id, movie_id)
),
viewing AS (
    SELECT movie_id, list(event_type) AS types, greatest(max(progress_seconds), 0) AS reach
    FROM started
    GROUP BY user_id, session_id, movie_id
)
SELECT movie_id,
       count(*) AS viewings,
       count(*) FILTER (list_contains(types, 'VIEW_PAUSED')) AS paused,
       count(*) FILTER (list_contains(types, 'LIKED')) AS liked,
       count(*) FILTER (list_contains(types, 'VIEW_FINISHED')) AS finished,
       finished / viewings AS completion_rate,
       sum(reach)::BIGINT AS reached_seconds,
       quantile_disc(reach, 0.5) FILTER (NOT list_contains(types, 'VIEW_FINISHED')) AS median_dropoff_seconds
FROM viewing
GROUP BY movie_id
