SELECT event_date,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY viewers DESC, movie_id) AS INTEGER) AS movie_rank,
       movie_id, viewers, views
FROM (
    SELECT event_time::DATE AS event_date, movie_id, count(DISTINCT user_id) AS viewers, count(*) AS views
    FROM movie_events
    WHERE event_type = 'VIEW_STARTED'
    GROUP BY ALL
)
QUALIFY movie_rank <= 10
