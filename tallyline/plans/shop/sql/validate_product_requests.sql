SELECT seq, operation, bad_fields = '' AS is_valid, bad_fields
FROM (
    SELECT seq, operation, operation = 'UPDATE_PRODUCT' AS is_patch,
           concat_ws(',',
               if(coalesce(length(category) BETWEEN 1 AND 100, is_patch), NULL, 'category'),
               if(length(description) > 4000, 'description', NULL),
               if(coalesce(length(name) BETWEEN 1 AND 255, is_patch), NULL, 'name'),
               if(coalesce(price >= 0.01, is_patch), NULL, 'price'),
               if(coalesce(status IN ('ACTIVE', 'INACTIVE', 'ARCHIVED'), is_patch), NULL, 'status'),
               if(coalesce(stock >= 0, is_patch), NULL, 'stock'),
               if(is_patch AND target_uuid IS NULL, 'target_id', NULL)) AS bad_fields
    FROM {{requests_with_uuids}}
    WHERE operation IN ('CREATE_PRODUCT', 'UPDATE_PRODUCT')
)
