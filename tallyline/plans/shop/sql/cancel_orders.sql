WITH judged AS (
    SELECT seq, lower(target_id) AS order_id,
           CASE WHEN guard.outcome IS NULL THEN 'VALIDATION_ERROR'
                WHEN guard.outcome = 'OK'
                     AND row_number() OVER (PARTITION BY lower(target_id), guard.outcome ORDER BY seq) > 1
                    THEN 'INVALID_STATE_TRANSITION'
                ELSE guard.outcome END AS outcome
    FROM api_requests LEFT JOIN {{order_access_guard}} AS guard USING (seq)
    WHERE api_requests.operation = 'CANCEL_ORDER'
)
SELECT seq, outcome, total_amount,
       if(outcome = 'OK',
          (SELECT coalesce(sum(quantity), 0)::BIGINT FROM order_items
           WHERE order_items.order_id = judged.order_id AND product_id IN (SELECT id FROM products)),
          NULL) AS units_returned,
       if(code IS NULL, NULL,
          greatest(coalesce(current_uses, 0) - row_number() OVER (PARTITION BY code ORDER BY seq), 0))::INTEGER
              AS promo_uses_after
FROM judged
LEFT JOIN shop_orders ON shop_orders.id = order_id AND outcome = 'OK'
LEFT JOIN promo_codes ON promo_codes.id = promo_code_id
