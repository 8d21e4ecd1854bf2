-- One row per profile with region and event activity of that exact user_id.
WITH a AS (
  SELECT user_id, count(*) AS events,
         count(*) FILTER (WHERE lower(regexp_replace(event_type, '^[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+|[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+$', '', 'g')) = 'purchase') AS purchases,
         max("timestamp") AS last_event
  FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT p.user_id, p.tier, c.sales_region, p.lifetime_value,
       coalesce(a.events, 0)::BIGINT AS events, coalesce(a.purchases, 0)::BIGINT AS purchases, a.last_event
FROM user_profiles p
LEFT JOIN countries c
  ON c.country_code = upper(regexp_replace(p.country_code, '^[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+|[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+$', '', 'g'))
LEFT JOIN a ON a.user_id = p.user_id
