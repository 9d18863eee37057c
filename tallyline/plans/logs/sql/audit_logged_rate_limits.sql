WITH refusals AS (
    SELECT request_id, lower(user_id) AS caller, logged_at - to_milliseconds(duration_ms) AS started_at
    FROM {{log_entries}}
    WHERE method = 'POST' AND endpoint = '/orders' AND status_code = 429
    QUALIFY line_id = min(line_id) OVER (PARTITION BY request_id)
)
SELECT request_id, started_at, max(created_at) AS last_operation_at,
       coalesce(max(created_at) > started_at - INTERVAL 60 SECOND, false) AS justified
FROM refusals
LEFT JOIN user_operations ON user_id = caller AND operation_type = 'CREATE_ORDER' AND created_at <= started_at
GROUP BY request_id, started_at
