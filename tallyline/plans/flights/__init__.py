"""Jobs that process the flight service's schedule, reservations, bookings and requests."""
