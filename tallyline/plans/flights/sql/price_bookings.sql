SELECT seq, if(id IS NULL, 'NOT_FOUND', 'OK') AS outcome, flight_id, seat_count,
       CAST(flights.price::DECIMAL(20, 2) * seat_count AS DECIMAL(20, 2)) AS total_price
FROM api_requests LEFT JOIN flights ON id = flight_id
WHERE seq IN (SELECT seq FROM {{validate_booking_requests}} WHERE is_valid)
