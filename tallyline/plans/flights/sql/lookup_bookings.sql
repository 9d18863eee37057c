SELECT seq, if(booking_id IS NULL, 'NOT_FOUND', 'OK') AS outcome, served.*
FROM api_requests LEFT JOIN {{served_bookings}} AS served ON booking_id = target_id
WHERE operation = 'GET_BOOKING'
