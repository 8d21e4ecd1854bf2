-- Event-type distribution: count and mean value per event type, most frequent first.
SELECT event_type, count(*)::BIGINT AS event_count, avg(event_value)::DOUBLE AS avg_value
FROM user_events
GROUP BY event_type
ORDER BY event_count DESC, event_type ASC NULLS LAST
