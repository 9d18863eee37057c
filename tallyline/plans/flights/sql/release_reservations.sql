WITH asked AS (
    SELECT seq, target_id, regexp_matches(target_id, '[^\x00-\x20]') AS is_valid
    FROM api_requests
    WHERE operation = 'RELEASE_SEATS'
),
released AS (
    SELECT seq, flight_id, seat_count,
           least(total_seats, available_seats + sum(seat_count) OVER (PARTITION BY flight_id ORDER BY seq))::INTEGER
               AS seats_left
    FROM (SELECT target_id, min(seq) AS seq FROM asked WHERE is_valid GROUP BY target_id)
    JOIN seat_reservations ON booking_id = target_id AND seat_reservations.status = 'ACTIVE'
    JOIN flights ON flights.id = flight_id
)
SELECT seq,
       CASE WHEN flight_id IS NOT NULL THEN 'RELEASED' WHEN is_valid THEN 'NOT_FOUND' ELSE 'INVALID_ARGUMENT' END
           AS outcome,
       flight_id, seat_count, seats_left
FROM asked LEFT JOIN released USING (seq)
