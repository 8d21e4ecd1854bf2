-- Null count of every column of the event history.
SELECT 'event_id' AS "column", count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS null_count FROM user_events
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM user_events
UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM user_events
UNION ALL SELECT 'event_value', count(*) FILTER (WHERE event_value IS NULL) FROM user_events
UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM user_events
UNION ALL SELECT 'platform', count(*) FILTER (WHERE platform IS NULL) FROM user_events
UNION ALL SELECT 'properties', count(*) FILTER (WHERE properties IS NULL) FROM user_events
