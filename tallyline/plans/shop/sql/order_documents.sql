SELECT shop_orders.id AS order_id, status, total_amount, count(item.id) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       concat('[', string_agg('{"product_id":' || to_json(product_id) || ',"quantity":' || quantity
                              || ',"price_at_order":"' || price_at_order || '"}',
                              ',' ORDER BY product_id, item.id), ']') AS lines_json
FROM shop_orders LEFT JOIN order_items AS item ON item.order_id = shop_orders.id
GROUP BY 1, 2, 3
