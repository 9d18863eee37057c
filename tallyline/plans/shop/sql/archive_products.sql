SELECT products.* REPLACE (if(archived_at IS NULL, status, 'ARCHIVED') AS status,
                           coalesce(archived_at, updated_at) AS updated_at)
FROM products
LEFT JOIN (
    SELECT id, arg_max(updated_at, seq) AS archived_at
    FROM {{product_edits}}
    WHERE operation = 'ARCHIVE_PRODUCT'
    GROUP BY id
) USING (id)
