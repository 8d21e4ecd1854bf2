-- Inactivity sessions per user: a new session starts when an event follows the previous event of
-- the same user by more than 30 minutes. Events: latest version per event_id with user and time.
WITH c AS (
  SELECT event_id, user_id, lower(regexp_replace(event_type, '^[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+|[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+$', '', 'g')) AS event_type,
         event_value, "timestamp", platform
  FROM user_events
), latest AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY event_id
          ORDER BY "timestamp" DESC NULLS LAST, event_value DESC NULLS LAST, platform ASC NULLS LAST,
                 user_id ASC NULLS LAST, event_type ASC NULLS LAST) = 1
), ev AS (
  SELECT l.user_id, l."timestamp" AS ts, l.event_type, coalesce(t.is_conversion, false) AS is_conversion
  FROM latest l LEFT JOIN event_types t ON t.event_type = l.event_type
  WHERE l.user_id IS NOT NULL AND l."timestamp" IS NOT NULL
), starts AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS new_session
  FROM ev
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no
  FROM starts
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS duration_seconds,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE is_conversion) AS conversions
FROM numbered
GROUP BY user_id, session_no
