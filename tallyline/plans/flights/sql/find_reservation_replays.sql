SELECT seq, target_id AS booking_id, id IS NOT NULL AS is_replay, id AS reservation_id,
       held.status AS reservation_status,
       if(id IS NULL, NULL, asked.flight_id IS DISTINCT FROM held.flight_id OR asked.seat_count != held.seat_count)
           AS arguments_differ
FROM api_requests AS asked LEFT JOIN seat_reservations AS held ON held.booking_id = target_id
WHERE operation = 'RESERVE_SEATS' AND asked.seat_count >= 1 AND regexp_matches(target_id, '[^\x00-\x20]')
