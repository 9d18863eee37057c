"""Operators for the flight service: searches, seats, bookings, routing and drift between its two databases.

``requests`` is always a DataFrame with the ``api_requests`` schema. Booking ids are matched exactly.
"""
