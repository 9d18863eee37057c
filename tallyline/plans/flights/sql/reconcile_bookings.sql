SELECT * FROM (
    SELECT coalesce(booked.id, booking_id) AS booking_id,
           unnest([if(booked.id IS NULL, 'RESERVATION_WITHOUT_BOOKING', NULL),
                   if(held.id IS NULL, 'BOOKING_WITHOUT_RESERVATION', NULL),
                   if(booked.status = 'CANCELLED' AND held.status = 'ACTIVE', 'CANCELLED_HOLDS_SEATS', NULL),
                   if(booked.status = 'CONFIRMED' AND held.status != 'ACTIVE', 'CONFIRMED_WITHOUT_SEATS', NULL),
                   if(booked.flight_id != held.flight_id, 'FLIGHT_MISMATCH', NULL),
                   if(booked.seat_count != held.seat_count, 'SEAT_MISMATCH', NULL)]) AS issue,
           booked.status AS booking_status, held.status AS reservation_status,
           booked.seat_count AS booked_seats, held.seat_count AS reserved_seats
    FROM bookings AS booked FULL JOIN seat_reservations AS held ON booking_id = booked.id
)
WHERE issue IS NOT NULL
