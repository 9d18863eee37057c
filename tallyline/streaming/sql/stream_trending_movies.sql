WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM movie_events
    WHERE event_type = 'VIEW_STARTED'
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY viewers DESC, movie_id) AS INTEGER) AS movie_rank,
       movie_id, viewers, views
FROM (SELECT window_start, movie_id, count(DISTINCT user_id) AS viewers, count(*) AS views FROM windowed GROUP BY ALL)
QUALIFY movie_rank <= 10
