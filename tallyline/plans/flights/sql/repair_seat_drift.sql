WITH active AS (
    SELECT flight_id, seat_count, booking_id NOT IN (SELECT id FROM bookings WHERE status != 'CANCELLED') AS is_stale
    FROM seat_reservations
    WHERE status = 'ACTIVE'
)
SELECT id AS flight_id, count(*) FILTER (is_stale) AS reservations_released,
       coalesce(sum(seat_count) FILTER (is_stale), 0)::BIGINT AS seats_released,
       available_seats AS available_before,
       greatest(total_seats - coalesce(sum(seat_count) FILTER (NOT is_stale), 0), 0)::INTEGER AS available_after,
       greatest(coalesce(sum(seat_count) FILTER (NOT is_stale), 0) - total_seats, 0)::BIGINT AS oversold_seats
FROM flights LEFT JOIN active ON active.flight_id = id
GROUP BY id, total_seats, available_seats
