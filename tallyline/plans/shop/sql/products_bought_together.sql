WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT order_id, product_id
        FROM order_items
        WHERE order_id IN (SELECT id FROM shop_orders WHERE status != 'CANCELED')
    )
),
pairs AS (
    SELECT own.product_id, other.product_id AS companion_id, own.baskets, other.baskets AS companion_baskets,
           count(*) AS together
    FROM contents AS own JOIN contents AS other ON own.order_id = other.order_id AND own.product_id != other.product_id
    GROUP BY ALL
    HAVING together >= 2
)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS INTEGER)
           AS companion_rank,
       companion_id, together, together / baskets AS confidence,
       confidence / (companion_baskets / (SELECT count(DISTINCT order_id) FROM contents)) AS lift
FROM pairs
QUALIFY companion_rank <= 5
