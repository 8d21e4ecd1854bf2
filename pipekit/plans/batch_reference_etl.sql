-- Clean events joined to profile and country, aggregated per region, UTC day and canonical type.
WITH e AS (
  SELECT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
         lower(regexp_replace(event_type, '^[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+|[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+$', '', 'g')) AS event_type,
         event_value
  FROM user_events
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT coalesce(c.sales_region, 'UNKNOWN') AS sales_region, e.event_date, e.event_type,
       count(*)::BIGINT AS events, count(DISTINCT e.user_id)::BIGINT AS users,
       sum(e.event_value)::BIGINT AS total_value
FROM e
LEFT JOIN user_profiles p ON p.user_id = e.user_id
LEFT JOIN countries c
  ON c.country_code = upper(regexp_replace(p.country_code, '^[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+|[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+$', '', 'g'))
GROUP BY ALL
