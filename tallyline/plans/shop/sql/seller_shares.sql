-- Each seller's gross and net of each settled order, in cents.
WITH settled AS (
    SELECT * FROM shop_orders
    WHERE status IN ('PAID', 'SHIPPED', 'COMPLETED') AND created_at IS NOT NULL
      AND id NOT IN (SELECT order_id FROM {{audit_order_totals}})
      AND id NOT IN (SELECT order_id FROM order_items WHERE quantity <= 0 OR price_at_order <= 0)
),
per_seller AS (
    SELECT order_id, coalesce(seller_id, 'UNASSIGNED') AS seller_id,
           date_trunc('week', settled.created_at)::DATE AS week_start, (total_amount * 100)::HUGEINT AS total,
           sum(quantity) AS units, sum((price_at_order * 100)::HUGEINT * quantity) AS gross
    FROM settled JOIN order_items ON order_id = settled.id LEFT JOIN products ON products.id = product_id
    GROUP BY 1, 2, 3, 4
),
floored AS (
    SELECT *, total * gross // sum(gross) OVER whole AS cents, total * gross % sum(gross) OVER whole AS remainder
    FROM per_seller WINDOW whole AS (PARTITION BY order_id)
)
SELECT *, cents + (row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, seller_id)
                   <= total - sum(cents) OVER (PARTITION BY order_id))::INT AS net
FROM floored
