-- The number of open playbacks can only peak when one opens, or at midnight.
WITH daily AS (
    SELECT event_date, greatest(started_at, event_date::TIMESTAMP) AS opens, ended_at
    FROM {{event_days}} JOIN {{playback_sessions}} ON event_date BETWEEN started_at::DATE AND ended_at::DATE
),
moments AS (
    SELECT event_date, moment, count(*) AS playbacks, count(*) FILTER (moment BETWEEN opens AND ended_at) AS open_now
    FROM (SELECT DISTINCT event_date, opens AS moment FROM daily) JOIN daily USING (event_date)
    GROUP BY ALL
)
SELECT event_date, playbacks, max(open_now) AS peak_playbacks, first(moment ORDER BY open_now DESC, moment) AS peak_at
FROM moments
GROUP BY ALL
