SELECT * FROM {{served_bookings}} WHERE user_id IN (SELECT user_id FROM api_requests WHERE operation = 'LIST_BOOKINGS')
