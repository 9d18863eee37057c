WITH line AS {{cart_lines}}
SELECT * FROM (
    SELECT seq, min(line_no) AS line_no, operation, product_id, sum(quantity)::BIGINT AS requested,
           stock::BIGINT AS available
    FROM line
    WHERE operation = 'CREATE_ORDER'
    GROUP BY ALL
    UNION ALL
    SELECT seq, line_no, operation, product_id, quantity,
           CAST(stock
               + (SELECT coalesce(sum(held.quantity), 0) FROM order_items AS held
                  WHERE held.order_id = line.order_id AND held.product_id = line.product_id)
               - (sum(quantity) OVER (PARTITION BY seq, product_id ORDER BY line_no) - quantity) AS BIGINT)
    FROM line
    WHERE operation = 'UPDATE_ORDER'
)
WHERE requested > available
