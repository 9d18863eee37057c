SELECT seq,
       CASE WHEN target_uuid IS NULL THEN 'VALIDATION_ERROR' WHEN id IS NULL THEN 'PRODUCT_NOT_FOUND'
           ELSE 'OK' END AS outcome,
       id AS product_id, products.* EXCLUDE (id, seller_id)
FROM {{requests_with_uuids}} LEFT JOIN products ON id = target_uuid
WHERE operation = 'GET_PRODUCT'
