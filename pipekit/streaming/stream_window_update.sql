-- Every window with a timed event, latest values: the per-minute counts per event type.
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS window_start,
       timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp")) + INTERVAL 1 MINUTE) AS window_end,
       event_type, count(*)::BIGINT AS event_count, avg(event_value)::DOUBLE AS avg_value
FROM user_events
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
