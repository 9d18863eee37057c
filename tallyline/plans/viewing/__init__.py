"""Jobs that process the video service's events."""
