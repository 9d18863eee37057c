WITH chosen AS (
    SELECT *, count(*) AS copies FROM movie_events
    WHERE user_id IN (SELECT user_id FROM api_requests WHERE operation = 'PUBLISH_EVENT')
      AND event_time::DATE >= (SELECT max(event_time)::DATE - 27 FROM movie_events)
    GROUP BY ALL
)
SELECT * EXCLUDE (copies), (year(event_time) * 100 + month(event_time))::INT AS event_month,
       row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS event_no, copies
FROM chosen
