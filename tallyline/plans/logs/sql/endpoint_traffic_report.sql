SELECT logged_at::DATE AS log_date, method,
       array_to_string([if(regexp_full_match(piece, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'),
                           '{id}', piece)
                        FOR piece IN string_split(endpoint, '/')], '/') AS route,
       count(*) AS requests,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
       count(DISTINCT lower(user_id)) AS users,
       avg(duration_ms) AS mean_ms,
       list(duration_ms ORDER BY duration_ms)[(count(*) * 95 + 99) // 100] AS p95_ms,
       max(duration_ms) AS max_ms
FROM (SELECT * FROM {{log_entries}} QUALIFY line_id = min(line_id) OVER (PARTITION BY request_id))
GROUP BY 1, 2, 3
