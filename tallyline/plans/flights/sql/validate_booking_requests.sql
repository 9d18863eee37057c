SELECT seq, bad_fields = '' AS is_valid, bad_fields
FROM (
    SELECT seq,
           concat_ws(',',
               if(flight_id IS NULL, 'flight_id', NULL),
               if(length(passenger_email) <= 255
                  AND len(string_split(passenger_email, '@')) = 2
                  AND NOT regexp_matches(passenger_email, '[\x00-\x20]')
                  AND NOT list_contains(string_split(replace(passenger_email, '@', '.'), '.'), ''),
                  NULL, 'passenger_email'),
               if(length(passenger_name) <= 255 AND regexp_matches(passenger_name, '[^\x00-\x20]'),
                  NULL, 'passenger_name'),
               if(seat_count >= 1, NULL, 'seat_count'),
               if(regexp_matches(user_id, '[^\x00-\x20]'), NULL, 'user_id')) AS bad_fields
    FROM api_requests
    WHERE operation = 'CREATE_BOOKING'
)
