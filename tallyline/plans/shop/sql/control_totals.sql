WITH lines AS (
    SELECT order_id, count(*) AS line_count, sum(quantity) AS units,
           sum(price_at_order::DECIMAL(20, 2) * quantity) AS gross,
           count(*) FILTER (status IS DISTINCT FROM 'ACTIVE') AS unavailable
    FROM order_items LEFT JOIN products ON products.id = product_id
    GROUP BY order_id
)
SELECT status, count(*) AS order_count, count(DISTINCT user_id) AS buyers, count(promo_code_id) AS promo_orders,
       coalesce(sum(line_count), 0)::BIGINT AS line_count, coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(gross), 0)::DECIMAL(38, 2) AS gross_amount,
       coalesce(sum(discount_amount), 0)::DECIMAL(38, 2) AS discount_amount,
       sum(total_amount)::DECIMAL(38, 2) AS total_amount,
       coalesce(sum(unavailable), 0)::BIGINT AS unavailable_lines,
       count(*) FILTER (id IN (SELECT order_id FROM {{audit_order_totals}})) AS failed_audit
FROM shop_orders LEFT JOIN lines ON order_id = id
GROUP BY status
