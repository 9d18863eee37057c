"""Jobs that process the shop's access log."""
