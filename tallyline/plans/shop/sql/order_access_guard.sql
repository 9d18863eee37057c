SELECT seq, operation,
       CASE WHEN id IS NULL THEN 'ORDER_NOT_FOUND'
            WHEN shop_orders.user_id != user_uuid THEN 'ORDER_OWNERSHIP_VIOLATION'
            WHEN shop_orders.status = 'CREATED' THEN 'OK'
            WHEN shop_orders.status = 'PAYMENT_PENDING' AND operation = 'CANCEL_ORDER' THEN 'OK'
            ELSE 'INVALID_STATE_TRANSITION' END AS outcome,
       shop_orders.status AS order_status
FROM {{requests_with_uuids}} LEFT JOIN shop_orders ON id = target_uuid
WHERE operation IN ('UPDATE_ORDER', 'CANCEL_ORDER') AND user_uuid IS NOT NULL AND target_uuid IS NOT NULL
