WITH judged AS (
    SELECT seq, target_id,
           CASE WHEN id IS NULL THEN 'NOT_FOUND'
                WHEN bookings.status = 'CONFIRMED'
                     AND row_number() OVER (PARTITION BY id ORDER BY seq) = 1 THEN 'CANCELLED'
                ELSE 'CONFLICT' END AS outcome
    FROM api_requests LEFT JOIN bookings ON id = target_id
    WHERE operation = 'CANCEL_BOOKING'
),
released AS (
    SELECT seq, seat_count,
           least(total_seats, available_seats + sum(seat_count) OVER (PARTITION BY flight_id ORDER BY seq))::INTEGER
               AS seats_left
    FROM judged
    JOIN seat_reservations ON booking_id = target_id AND seat_reservations.status = 'ACTIVE'
    JOIN flights ON flights.id = flight_id
    WHERE outcome = 'CANCELLED'
)
SELECT seq, outcome, if(outcome = 'CANCELLED', coalesce(seat_count, 0), NULL) AS seats_released, seats_left
FROM judged LEFT JOIN released USING (seq)
