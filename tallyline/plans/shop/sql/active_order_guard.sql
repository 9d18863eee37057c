SELECT seq, if(count(id) > 0, 'ORDER_HAS_ACTIVE', 'OK') AS outcome, count(id) AS active_orders,
       first(id ORDER BY created_at DESC NULLS LAST, id DESC) AS newest_order_id
FROM {{requests_with_uuids}}
LEFT JOIN shop_orders ON shop_orders.user_id = user_uuid AND shop_orders.status IN ('CREATED', 'PAYMENT_PENDING')
WHERE operation = 'CREATE_ORDER' AND user_uuid IS NOT NULL
GROUP BY seq
