"""Transform viewing events from requests and topic messages into engagement, retention and playback metrics.

``events`` is always a DataFrame with the event table's schema, including ``event_date``.
"""
