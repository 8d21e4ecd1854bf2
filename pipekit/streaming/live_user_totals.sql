-- Totals per user over all live events; a message within 2 days after another one with its event_id counts as redelivered.
WITH texts AS MATERIALIZED (
  SELECT topic, "partition", "offset", "timestamp" AS seen, try(decode(value)) AS text FROM topic_messages),
parsed AS (
  SELECT * EXCLUDE text, text::JSON AS j FROM (SELECT * FROM texts WHERE json_valid(text)) WHERE json_type(text) = 'OBJECT'),
events AS (
  SELECT j->>'event_id' AS event_id, j->>'user_id' AS user_id, j->>'event_type' AS event_type,
         CASE WHEN regexp_full_match(j->>'event_value', '-?[0-9]+') THEN TRY_CAST(j->>'event_value' AS INT) END AS event_value,
         CASE WHEN regexp_full_match(j->>'timestamp', '-?[0-9]+') THEN epoch_ms(TRY_CAST(j->>'timestamp' AS BIGINT)) END AS event_time,
         seen, lag(seen) OVER (PARTITION BY j->>'event_id' ORDER BY seen, topic, "partition", "offset") AS seen_before
  FROM parsed WHERE j->>'event_id' IS NOT NULL AND j->>'user_id' IS NOT NULL)
SELECT user_id, count(*) AS total_events, count(*) FILTER (event_type = 'purchase') AS purchase_count,
       sum(event_value)::BIGINT AS total_value, max(event_time)::TIMESTAMPTZ AS last_event
FROM events WHERE seen_before IS NULL OR seen - seen_before > INTERVAL 48 HOURS GROUP BY user_id
