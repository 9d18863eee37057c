WITH RECURSIVE usable AS (
    SELECT * FROM flights WHERE status = 'SCHEDULED' AND available_seats > 0 AND arrival_time > departure_time
),
trips AS (
    SELECT origin, destination, departure_time::DATE AS day, price::DECIMAL(20, 2) AS total_price, 1 AS legs,
           arrival_time, [origin, destination] AS visited
    FROM usable
    WHERE origin != destination
    UNION ALL
    SELECT trips.origin, usable.destination, day, CAST(total_price + price AS DECIMAL(20, 2)), legs + 1,
           usable.arrival_time, list_append(visited, usable.destination)
    FROM trips JOIN usable ON usable.origin = trips.destination
    WHERE legs < 3 AND NOT list_contains(visited, usable.destination)
      AND departure_time BETWEEN trips.arrival_time + INTERVAL 45 MINUTE AND trips.arrival_time + INTERVAL 24 HOUR
)
SELECT origin, destination, day AS travel_date, total_price, legs, arrival_time
FROM (SELECT DISTINCT origin, destination, day FROM {{flight_searches}} WHERE is_valid AND day IS NOT NULL)
LEFT JOIN trips USING (origin, destination, day)
QUALIFY row_number() OVER (PARTITION BY origin, destination, day ORDER BY total_price, legs, arrival_time) = 1
