"""Shop operators for the product catalog, order rules and reporting.

``requests`` is always a DataFrame with the ``api_requests`` schema. UUIDs in requests are case-insensitive.
"""
