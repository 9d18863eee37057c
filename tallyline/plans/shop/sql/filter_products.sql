SELECT id AS product_id, * EXCLUDE (id, seller_id) FROM products WHERE status = 'ACTIVE'
