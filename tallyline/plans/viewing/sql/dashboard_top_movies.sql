SELECT CAST(row_number() OVER (ORDER BY viewers DESC, movie_id) AS INTEGER) AS movie_rank, movie_id, viewers
FROM (
    SELECT movie_id, count(DISTINCT user_id) AS viewers
    FROM movie_events
    WHERE event_type = 'VIEW_STARTED' AND event_time::DATE >= (SELECT max(event_time)::DATE - 7 FROM movie_events)
    GROUP BY movie_id
)
QUALIFY movie_rank <= 10
