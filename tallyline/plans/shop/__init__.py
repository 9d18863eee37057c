"""Jobs that process the shop's catalog, orders and requests."""
