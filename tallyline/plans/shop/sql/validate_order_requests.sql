WITH sound_carts AS (
    SELECT seq
    FROM (SELECT seq, unnest(cart) AS line FROM api_requests)
    GROUP BY seq
    HAVING count(*) <= 50
       AND count(*) = count(*) FILTER (line.quantity BETWEEN 1 AND 999
               AND regexp_full_match(line.product_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'))
)
SELECT seq, operation, bad_fields = '' AS is_valid, bad_fields
FROM (
    SELECT seq, operation,
           concat_ws(',',
               if(operation != 'CANCEL_ORDER' AND seq NOT IN (SELECT seq FROM sound_carts), 'cart', NULL),
               if(operation != 'CANCEL_ORDER' AND NOT regexp_full_match(promo_code, '[A-Z0-9_]{4,20}'),
                  'promo_code', NULL),
               if(operation != 'CREATE_ORDER' AND target_uuid IS NULL, 'target_id', NULL),
               if(user_uuid IS NULL, 'user_id', NULL)) AS bad_fields
    FROM {{requests_with_uuids}}
    WHERE operation IN ('CREATE_ORDER', 'UPDATE_ORDER', 'CANCEL_ORDER')
)
