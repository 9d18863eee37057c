SELECT * FROM {{playback_sessions}}
