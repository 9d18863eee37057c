WITH requests AS (
    SELECT *, logged_at::DATE AS log_date FROM {{log_entries}}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY line_id) = 1
),
viewed AS (
    SELECT log_date, lower(endpoint[11:]) AS product_id, count(*) AS views FROM requests
    WHERE method = 'GET' AND status_code = 200
      AND regexp_full_match(endpoint, '/products/[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    GROUP BY ALL
),
sold AS (
    SELECT created_at::DATE AS log_date, product_id, count(DISTINCT order_id) AS order_count,
           sum(quantity) AS units, sum(price_at_order::DECIMAL(24, 2) * quantity) AS gross_revenue
    FROM shop_orders JOIN order_items ON order_id = shop_orders.id
    WHERE status != 'CANCELED' AND created_at::DATE IN (SELECT log_date FROM requests)
    GROUP BY ALL
)
SELECT log_date, product_id, category, coalesce(views, 0) AS views, coalesce(order_count, 0) AS order_count,
       coalesce(units, 0)::BIGINT AS units, coalesce(gross_revenue, 0)::DECIMAL(38, 2) AS gross_revenue,
       coalesce(order_count, 0) / viewed.views AS conversion
FROM viewed FULL JOIN sold USING (log_date, product_id) JOIN products ON products.id = product_id
