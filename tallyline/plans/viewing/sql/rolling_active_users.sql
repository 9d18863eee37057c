WITH visits AS (
    SELECT user_id, day, lag(day) OVER (PARTITION BY user_id ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT user_id, event_time::DATE AS day FROM movie_events)
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (day = event_date) AS dau,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS wau,
       count(DISTINCT user_id) AS mau,
       count(*) FILTER (day = event_date AND previous_day IS NULL) AS new_users,
       count(*) FILTER (day = event_date AND previous_day < day - 7) AS returned_users,
       dau / greatest(mau, 1) AS stickiness
FROM {{event_days}} LEFT JOIN visits ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date
