-- Closed windows of the streaming job: per-minute counts per event type, window_end two minutes or more behind the latest event.
WITH w AS (
  SELECT timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS window_start,
         timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp")) + INTERVAL 1 MINUTE) AS window_end,
         event_type, count(*)::BIGINT AS event_count, avg(event_value)::DOUBLE AS avg_value
  FROM user_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT * FROM w WHERE window_end <= (SELECT max("timestamp") FROM user_events) - INTERVAL 2 MINUTE
