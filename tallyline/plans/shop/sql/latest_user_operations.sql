SELECT user_id, operation_type, first(id ORDER BY created_at DESC NULLS LAST, id DESC) AS operation_id,
       max(created_at) AS created_at, count(*) AS operations
FROM user_operations
GROUP BY ALL
