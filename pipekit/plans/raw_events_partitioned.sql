-- Every event as written; the empty event_type reads back as NULL (the missing-value partition).
SELECT event_id, user_id, nullif(event_type, '') AS event_type, event_value, "timestamp", platform, properties
FROM user_events
