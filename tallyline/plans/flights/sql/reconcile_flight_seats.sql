SELECT flight_id, seats_taken, seats_reserved, seats_booked, seats_taken - seats_reserved AS counter_drift,
       seats_reserved - seats_booked AS booking_drift, seats_booked > total_seats AS oversold
FROM (
    SELECT id AS flight_id, total_seats, CAST(total_seats - available_seats AS BIGINT) AS seats_taken,
           (SELECT coalesce(sum(seat_count), 0)::BIGINT FROM seat_reservations AS held
            WHERE held.flight_id = flights.id AND held.status = 'ACTIVE') AS seats_reserved,
           (SELECT coalesce(sum(seat_count), 0)::BIGINT FROM bookings AS booked
            WHERE booked.flight_id = flights.id AND booked.status = 'CONFIRMED') AS seats_booked
    FROM flights
)
WHERE counter_drift != 0 OR booking_drift != 0
