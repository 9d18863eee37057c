WITH histories AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id) AS order_no
    FROM shop_orders
    WHERE user_id IN (
        SELECT lower(user_id) FROM api_requests WHERE operation IN ('CREATE_ORDER', 'UPDATE_ORDER', 'CANCEL_ORDER')
    )
),
lines AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id)::INT AS line_no FROM order_items)
SELECT histories.id AS order_id, coalesce(line_no, 0) AS line_no, user_id, order_no, histories.status,
       histories.created_at, total_amount, product_id, quantity, price_at_order, products.name AS product_name
FROM histories LEFT JOIN lines ON order_id = histories.id LEFT JOIN products ON products.id = product_id
