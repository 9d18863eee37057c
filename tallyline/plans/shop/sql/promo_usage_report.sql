SELECT code,
       count(*) FILTER (status != 'CANCELED') AS live_orders,
       count(*) FILTER (status = 'CANCELED') AS canceled_orders,
       count(DISTINCT user_id) FILTER (status != 'CANCELED') AS buyers,
       coalesce(sum(discount_amount) FILTER (status != 'CANCELED'), 0) AS discount_given,
       coalesce(sum(total_amount) FILTER (status != 'CANCELED'), 0) AS revenue,
       coalesce(current_uses, 0) - live_orders AS counter_drift,
       live_orders > max_uses AS overdrawn
FROM promo_codes LEFT JOIN shop_orders ON promo_code_id = promo_codes.id
GROUP BY code, current_uses, max_uses
