SELECT id,
       coalesce(arg_max(edit.name, seq), any_value(products.name)) AS name,
       coalesce(arg_max(edit.description, seq), any_value(products.description)) AS description,
       coalesce(arg_max(edit.price, seq), any_value(products.price)) AS price,
       coalesce(arg_max(edit.stock, seq), any_value(products.stock)) AS stock,
       coalesce(arg_max(edit.category, seq), any_value(products.category)) AS category,
       coalesce(arg_max(edit.status, seq), any_value(products.status)) AS status,
       seller_id, created_at,
       coalesce(arg_max(edit.updated_at, seq), any_value(products.updated_at)) AS updated_at
FROM products LEFT JOIN (SELECT * FROM {{product_edits}} WHERE operation = 'UPDATE_PRODUCT') AS edit USING (id)
GROUP BY id, seller_id, created_at
