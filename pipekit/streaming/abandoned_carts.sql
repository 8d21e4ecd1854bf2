-- Items put in a cart without a purchase by the same user in the 24 hours after, once the watermark has passed these hours.
WITH texts AS MATERIALIZED (
  SELECT topic, "partition", "offset", "timestamp" AS seen, try(decode(value)) AS text FROM topic_messages),
parsed AS (
  SELECT * EXCLUDE text, text::JSON AS j FROM (SELECT * FROM texts WHERE json_valid(text)) WHERE json_type(text) = 'OBJECT'),
messages AS (
  SELECT j->>'event_id' AS event_id, j->>'user_id' AS user_id,
         lower(regexp_replace(j->>'event_type', '^[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+|[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+$', '', 'g')) AS kind,
         CASE WHEN regexp_full_match(j->>'timestamp', '-?[0-9]+') THEN epoch_ms(TRY_CAST(j->>'timestamp' AS BIGINT)) END AS event_time,
         j->'properties'->>'page' AS page, seen, topic, "partition", "offset"
  FROM parsed),
valid AS (SELECT * FROM messages WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL),
events AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seen, topic, "partition", "offset") = 1)
SELECT event_id, user_id, event_time::TIMESTAMPTZ AS cart_time, page FROM events AS cart
WHERE kind = 'add_to_cart' AND event_time + INTERVAL 24 HOURS <= (SELECT max(event_time) - INTERVAL 2 MINUTES FROM valid)
  AND NOT EXISTS (SELECT 1 FROM events AS p WHERE p.kind = 'purchase' AND p.user_id = cart.user_id
                  AND p.event_time > cart.event_time AND p.event_time <= cart.event_time + INTERVAL 24 HOURS)
