SELECT seq, if(id IS NULL, 'NOT_FOUND', 'OK') AS outcome, id AS flight_id, flight_number, airline, origin, destination,
       strftime(departure_time, '%Y-%m-%dT%H:%M:%S') AS departure_time,
       strftime(arrival_time, '%Y-%m-%dT%H:%M:%S') AS arrival_time,
       total_seats, available_seats, price::VARCHAR AS price,
       CASE WHEN status IN ('SCHEDULED', 'DEPARTED', 'CANCELLED', 'COMPLETED') THEN 'FLIGHT_STATUS_' || status
            WHEN id IS NOT NULL THEN 'FLIGHT_STATUS_UNSPECIFIED' END AS status
FROM (SELECT seq, flight_id AS wanted FROM api_requests WHERE operation = 'GET_FLIGHT') LEFT JOIN flights ON id = wanted
