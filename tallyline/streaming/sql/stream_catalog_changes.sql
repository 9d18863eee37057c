WITH versions AS (
    SELECT * FROM products
    UNION ALL BY NAME
    SELECT * FROM {{product_edits}}
)
SELECT id,
       last(name ORDER BY seq NULLS FIRST) FILTER (name IS NOT NULL) AS name,
       last(description ORDER BY seq NULLS FIRST) FILTER (description IS NOT NULL) AS description,
       last(price ORDER BY seq NULLS FIRST) FILTER (price IS NOT NULL) AS price,
       last(stock ORDER BY seq NULLS FIRST) FILTER (stock IS NOT NULL) AS stock,
       last(category ORDER BY seq NULLS FIRST) FILTER (category IS NOT NULL) AS category,
       last(status ORDER BY seq NULLS FIRST) FILTER (status IS NOT NULL) AS status,
       max(seller_id) AS seller_id,
       max(created_at) AS created_at,
       last(updated_at ORDER BY seq NULLS FIRST) AS updated_at
FROM versions
GROUP BY id
