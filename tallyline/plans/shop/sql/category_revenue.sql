WITH sales AS (
    SELECT shop_orders.created_at::DATE AS order_date, category, order_id, user_id, product_id, quantity,
           price_at_order::DECIMAL(20, 2) * quantity AS amount
    FROM order_items JOIN shop_orders ON shop_orders.id = order_id JOIN products ON products.id = product_id
    WHERE shop_orders.status != 'CANCELED' AND shop_orders.created_at IS NOT NULL
)
SELECT order_date, category, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers,
       sum(quantity)::BIGINT AS units, sum(amount) AS gross_revenue,
       first(product_id ORDER BY product_revenue DESC, product_id) AS top_product_id
FROM (SELECT *, sum(amount) OVER (PARTITION BY order_date, category, product_id) AS product_revenue FROM sales)
GROUP BY ALL
