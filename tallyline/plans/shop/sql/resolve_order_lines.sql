SELECT *, coalesce(arg_min(nullif(line_outcome, 'OK'), line_no) OVER (PARTITION BY seq), 'OK') AS request_outcome
FROM (
    SELECT seq, product_id, min(line_no) AS line_no, sum(quantity)::INTEGER AS quantity,
           CASE WHEN status IS NULL THEN 'PRODUCT_NOT_FOUND' WHEN status != 'ACTIVE' THEN 'PRODUCT_INACTIVE'
               ELSE 'OK' END AS line_outcome,
           if(status = 'ACTIVE', price, NULL) AS price_at_order
    FROM {{cart_lines}}
    WHERE operation = 'CREATE_ORDER'
    GROUP BY seq, product_id, status, price
)
