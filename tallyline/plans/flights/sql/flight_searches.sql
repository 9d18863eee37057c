-- The searches, with their day if they name one, and whether they are valid.
SELECT seq, origin, destination,
       if(regexp_full_match(travel_date, '\d{4}-\d{2}-\d{2}'), TRY_CAST(travel_date AS DATE), NULL) AS day,
       coalesce(regexp_matches(origin, '[^\x00-\x20]') AND regexp_matches(destination, '[^\x00-\x20]'), false)
           AND (day IS NOT NULL OR NOT regexp_matches(coalesce(travel_date, ''), '[^\x00-\x20]')) AS is_valid
FROM api_requests
WHERE operation = 'SEARCH_FLIGHTS'
