-- Per-user activity metrics over the whole event history.
SELECT user_id,
       count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count,
       avg(event_value)::DOUBLE AS avg_event_value,
       max(event_value) AS max_event_value,
       min("timestamp") AS first_event,
       max("timestamp") AS last_event
FROM user_events
GROUP BY user_id
