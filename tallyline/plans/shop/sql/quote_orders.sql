WITH carts AS (
    SELECT seq, requested_at, promo_code, sum(price::DECIMAL(20, 2) * quantity)::DECIMAL(20, 2) AS subtotal
    FROM {{cart_lines}}
    WHERE operation = 'CREATE_ORDER'
    GROUP BY ALL
    HAVING count(*) = count(*) FILTER (status = 'ACTIVE')
),
judged AS (
    SELECT seq, subtotal,
           CASE WHEN promo_code IS NULL THEN 'OK'
                WHEN id IS NULL OR active IS NOT TRUE OR coalesce(current_uses, 0) >= max_uses
                     OR requested_at < valid_from OR requested_at > valid_until THEN 'PROMO_CODE_INVALID'
                WHEN subtotal < coalesce(min_order_amount, 0) THEN 'PROMO_CODE_MIN_AMOUNT'
                ELSE 'OK' END AS outcome,
           CASE WHEN outcome != 'OK' THEN NULL
                WHEN discount_type = 'PERCENTAGE' THEN subtotal * least(discount_value, 70) * 0.01
                WHEN discount_type = 'FIXED_AMOUNT' THEN least(discount_value, subtotal)
                ELSE 0 END AS discount
    FROM carts LEFT JOIN promo_codes ON code = promo_code
)
SELECT seq, outcome, subtotal,
       round(discount, 2)::DECIMAL(20, 2) AS discount_amount,
       round(subtotal - discount, 2)::DECIMAL(20, 2) AS total_amount
FROM judged
