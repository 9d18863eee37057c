SELECT seq, id AS flight_id, if(is_valid, 'OK', 'INVALID_ARGUMENT') AS outcome,
       flight_number, departure_time, arrival_time, available_seats, price::DECIMAL(12, 2) AS price
FROM {{flight_searches}} AS asked
LEFT JOIN flights ON is_valid AND flights.origin = asked.origin AND flights.destination = asked.destination
                 AND status = 'SCHEDULED' AND (day IS NULL OR departure_time::DATE = day)
