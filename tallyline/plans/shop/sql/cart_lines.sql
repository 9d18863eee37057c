-- The cart lines of valid creations and amendments, with their product if it is known.
SELECT seq, operation, requested_at, lower(target_id) AS order_id, promo_code, line_no::INTEGER AS line_no,
       lower(line.product_id) AS product_id, line.quantity AS quantity, price, stock, status
FROM (
    SELECT seq, operation, requested_at, target_id, promo_code, unnest(cart) AS line,
           generate_subscripts(cart, 1) AS line_no
    FROM api_requests
    WHERE operation != 'CANCEL_ORDER' AND seq IN (SELECT seq FROM {{validate_order_requests}} WHERE is_valid)
)
LEFT JOIN products ON id = lower(line.product_id)
