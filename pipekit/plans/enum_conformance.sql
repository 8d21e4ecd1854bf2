-- Event-type spellings not in the catalog, with row counts and the catalog entry they map to.
WITH s AS (SELECT event_type, count(*)::BIGINT AS "rows" FROM user_events GROUP BY event_type)
SELECT s.event_type, s."rows", c.event_type AS canonical
FROM s
LEFT JOIN event_types c
  ON c.event_type = lower(regexp_replace(s.event_type, '^[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+|[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+$', '', 'g'))
WHERE s.event_type IS NULL OR s.event_type NOT IN (SELECT event_type FROM event_types)
