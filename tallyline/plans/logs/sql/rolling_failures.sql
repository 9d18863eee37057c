SELECT line_id, instance_id, status_code >= 503 AS failed,
       CAST(count(*) OVER recent AS INTEGER) AS window_calls,
       CAST(count(*) FILTER (status_code >= 503) OVER recent AS INTEGER) AS window_failures,
       failed AND window_failures >= 5 AS tripped
FROM {{log_entries}}
WHERE status_code IN (503, 504) OR status_code BETWEEN 200 AND 299
WINDOW recent AS (PARTITION BY instance_id ORDER BY line_id ROWS 9 PRECEDING)
