-- The lines that are complete request entries.
WITH documents AS (SELECT line_id, instance_id, TRY_CAST(line_text AS JSON) AS line FROM access_log),
fields AS (
    SELECT line_id, instance_id,
           line ->> 'request_id' AS request_id, line ->> 'method' AS method, line ->> 'endpoint' AS endpoint,
           if(json_type(line, 'status_code') LIKE '%BIGINT', TRY_CAST(line ->> 'status_code' AS INTEGER), NULL)
               AS status_code,
           if(json_type(line, 'duration_ms') LIKE '%BIGINT', TRY_CAST(line ->> 'duration_ms' AS BIGINT), NULL)
               AS duration_ms,
           if(regexp_full_match(line ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z'),
              TRY_CAST(left(rtrim(line ->> 'timestamp', 'Z'), 26) AS TIMESTAMP), NULL) AS logged_at,
           line ->> 'user_id' AS user_id, line ->> 'body' AS body
    FROM documents
)
SELECT * FROM fields WHERE COLUMNS(* EXCLUDE (user_id, body)) IS NOT NULL
