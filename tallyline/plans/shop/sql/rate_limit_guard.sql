SELECT seq, operation, max(created_at) AS last_operation_at,
       if(max(created_at) > requested_at - INTERVAL 60 SECOND, 'ORDER_LIMIT_EXCEEDED', 'OK') AS outcome
FROM {{requests_with_uuids}}
LEFT JOIN user_operations ON user_operations.user_id = user_uuid AND operation_type = operation
    AND created_at <= requested_at
WHERE operation IN ('CREATE_ORDER', 'UPDATE_ORDER') AND user_uuid IS NOT NULL
GROUP BY seq, operation, requested_at
