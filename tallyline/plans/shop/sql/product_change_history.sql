WITH states AS (
    SELECT id, seq, updated_at,
           {'price': last_value(price IGNORE NULLS) OVER so_far,
            'category': last_value(category IGNORE NULLS) OVER so_far,
            'status': last_value(status IGNORE NULLS) OVER so_far} AS tracked
    FROM (SELECT * FROM products UNION ALL BY NAME SELECT * FROM {{product_edits}})
    WINDOW so_far AS (PARTITION BY id ORDER BY seq NULLS FIRST)
),
changes AS (
    SELECT * FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id AS product_id, CAST(row_number() OVER versions - 1 AS INTEGER) AS version_no,
       tracked.price AS price, tracked.category AS category, tracked.status AS status,
       seq AS from_seq, lead(seq) OVER versions AS to_seq,
       updated_at AS valid_from, lead(updated_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY id ORDER BY seq NULLS FIRST)
