WITH carts AS (
    SELECT seq, requested_at, order_id, sum(price::DECIMAL(20, 2) * quantity)::DECIMAL(20, 2) AS subtotal
    FROM {{cart_lines}}
    WHERE operation = 'UPDATE_ORDER'
    GROUP BY ALL
    HAVING count(*) = count(price)
),
judged AS (
    SELECT seq, subtotal, if(code IS NULL, NULL, coalesce(current_uses, 0)) AS uses,
           CASE WHEN promo_code_id IS NULL THEN 'NONE'
                WHEN active AND uses < max_uses AND requested_at BETWEEN valid_from AND valid_until
                     AND subtotal >= coalesce(min_order_amount, 0) THEN 'KEPT'
                ELSE 'DROPPED' END AS promo_outcome,
           CASE WHEN promo_outcome != 'KEPT' THEN 0
                WHEN discount_type = 'PERCENTAGE' THEN subtotal * least(discount_value, 70) * 0.01
                ELSE least(discount_value, subtotal) END AS discount
    FROM carts JOIN shop_orders ON shop_orders.id = order_id LEFT JOIN promo_codes ON promo_codes.id = promo_code_id
)
SELECT seq, promo_outcome, subtotal,
       round(discount, 2)::DECIMAL(20, 2) AS discount_amount,
       round(subtotal - discount, 2)::DECIMAL(20, 2) AS total_amount,
       CASE WHEN promo_outcome != 'DROPPED' THEN uses WHEN uses > 0 THEN uses - 1 WHEN uses <= 0 THEN 0 END
           AS promo_uses_after
FROM judged
