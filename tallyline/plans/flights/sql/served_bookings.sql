-- All bookings as clients see them.
SELECT id AS booking_id, user_id, flight_id, passenger_name, passenger_email, seat_count,
       total_price::VARCHAR AS total_price, status,
       strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') AS created_at,
       strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%f') AS updated_at
FROM bookings
