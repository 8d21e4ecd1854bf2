-- Daily session funnel page_view -> add_to_cart -> purchase over the inactivity sessions (30-minute
-- gap); a step counts only when the session also holds every earlier step.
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
), s AS (
  SELECT min(ts) AS session_start,
         count(*) FILTER (WHERE event_type = 'page_view') > 0 AS v,
         count(*) FILTER (WHERE event_type = 'add_to_cart') > 0 AS a,
         count(*) FILTER (WHERE event_type = 'purchase') > 0 AS p,
         count(*) FILTER (WHERE is_conversion) > 0 AS conv
  FROM numbered GROUP BY user_id, session_no
), d AS (
  SELECT CAST(timezone('UTC', session_start) AS DATE) AS session_date, count(*) AS sessions,
         count(*) FILTER (WHERE v) AS viewed, count(*) FILTER (WHERE v AND a) AS carted,
         count(*) FILTER (WHERE v AND a AND p) AS purchased, count(*) FILTER (WHERE conv) AS converted
  FROM s GROUP BY 1
)
SELECT session_date, sessions, viewed, carted, purchased, converted,
       CASE WHEN viewed > 0 THEN carted / viewed END AS view_to_cart_rate,
       CASE WHEN carted > 0 THEN purchased / carted END AS cart_to_purchase_rate,
       CASE WHEN sessions > 0 THEN converted / sessions END AS conversion_rate
FROM d
