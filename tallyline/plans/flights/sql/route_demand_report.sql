WITH supply AS (
    SELECT origin, destination, departure_time::DATE AS day, count(*) AS flights, sum(total_seats) AS capacity,
           sum(total_seats - available_seats) AS taken,
           sum((SELECT sum(total_price) FROM bookings WHERE flight_id = flights.id AND bookings.status = 'CONFIRMED'))
               AS earned,
           min(price) FILTER (status = 'SCHEDULED' AND available_seats > 0) AS fare
    FROM flights
    WHERE status != 'CANCELLED'
    GROUP BY 1, 2, 3
),
demand AS (
    SELECT origin, destination, day, count(*) AS asked
    FROM {{flight_searches}}
    WHERE is_valid AND day IS NOT NULL
    GROUP BY ALL
)
SELECT origin, destination, day AS travel_date, coalesce(flights, 0) AS flight_count,
       coalesce(capacity, 0)::BIGINT AS seats, coalesce(taken, 0)::BIGINT AS seats_taken,
       taken / capacity AS load_factor,
       coalesce(earned, 0) AS revenue, fare::DECIMAL(12, 2) AS lowest_open_fare, coalesce(asked, 0) AS searches,
       asked IS NOT NULL AND fare IS NULL AS unmet
FROM supply FULL JOIN demand USING (origin, destination, day)
