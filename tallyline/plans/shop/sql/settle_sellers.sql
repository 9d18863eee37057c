SELECT seller_id, week_start, count(*) AS order_count, sum(units)::BIGINT AS units,
       (sum(gross)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS gross_amount,
       (sum(gross - net)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS discount_amount,
       (sum(net)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS net_amount
FROM {{seller_shares}} GROUP BY 1, 2
