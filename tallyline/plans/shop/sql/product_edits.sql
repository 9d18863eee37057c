-- The accepted patches and archive requests.
WITH known AS (SELECT * FROM {{requests_with_uuids}} WHERE target_uuid IN (SELECT id FROM products))
SELECT target_uuid AS id, seq, operation, requested_at AS updated_at, name, description, price, stock, category, status
FROM known
WHERE operation = 'UPDATE_PRODUCT' AND seq IN (SELECT seq FROM {{validate_product_requests}} WHERE is_valid)
UNION ALL BY NAME
SELECT target_uuid AS id, seq, operation, requested_at AS updated_at, 'ARCHIVED' AS status
FROM known
WHERE operation = 'ARCHIVE_PRODUCT'
