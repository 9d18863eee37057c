WITH summed AS (
    SELECT shop_orders.id AS order_id, promo_code_id, total_amount, discount_amount, count(quantity) AS line_count,
           coalesce(sum(price_at_order::DECIMAL(20, 2) * quantity), 0)::DECIMAL(24, 2) AS gross
    FROM shop_orders LEFT JOIN order_items ON order_items.order_id = shop_orders.id
    GROUP BY 1, 2, 3, 4
),
discounted AS (
    SELECT summed.*,
           CASE discount_type WHEN 'PERCENTAGE' THEN least(gross * discount_value * 0.01, gross * 0.7)
                              WHEN 'FIXED_AMOUNT' THEN least(discount_value, gross)
                              ELSE 0 END AS discount
    FROM summed LEFT JOIN promo_codes ON id = promo_code_id
)
SELECT order_id, line_count, gross::DECIMAL(38, 2) AS subtotal,
       round(discount, 2)::DECIMAL(38, 2) AS expected_discount, coalesce(discount_amount, 0) AS stored_discount,
       round(gross - discount, 2)::DECIMAL(38, 2) AS expected_total, total_amount AS stored_total
FROM discounted
WHERE line_count = 0 OR expected_discount != stored_discount OR expected_total != stored_total
