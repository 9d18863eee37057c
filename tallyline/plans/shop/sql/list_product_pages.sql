WITH asked AS (
    SELECT seq, status, category, coalesce(page_no, 0)::BIGINT AS page, coalesce(page_size, 20) AS size,
           page >= 0 AND size BETWEEN 1 AND 100
               AND coalesce(status IN ('ACTIVE', 'INACTIVE', 'ARCHIVED'), true) AS is_valid
    FROM api_requests
    WHERE operation = 'LIST_PRODUCTS'
),
matching AS (
    SELECT seq, products.*, row_number() OVER (PARTITION BY seq ORDER BY id) - page * size AS place
    FROM asked JOIN products
      ON coalesce(asked.status = products.status, true) AND coalesce(asked.category = products.category, true)
    WHERE is_valid
)
SELECT asked.seq, coalesce(place, 0)::INTEGER AS entry_no, if(is_valid, 'OK', 'VALIDATION_ERROR') AS outcome,
       if(is_valid, (SELECT count(*) FROM matching WHERE matching.seq = asked.seq), NULL) AS total_elements,
       id AS product_id, name, price, stock, shown.category, shown.status
FROM asked LEFT JOIN matching AS shown ON shown.seq = asked.seq AND place BETWEEN 1 AND size
