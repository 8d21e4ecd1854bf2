-- Clean events: canonical type in the catalog and not retired, latest row per event_id, valid value.
WITH c AS (
  SELECT event_id, user_id, lower(regexp_replace(event_type, '^[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+|[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+$', '', 'g')) AS event_type,
         event_value, "timestamp", platform, properties
  FROM user_events
), latest AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY event_id
          ORDER BY "timestamp" DESC NULLS LAST, event_value DESC NULLS LAST, platform ASC NULLS LAST,
                 user_id ASC NULLS LAST, event_type ASC NULLS LAST) = 1
)
SELECT l.event_id, l.user_id, l.event_type, l.event_value, l."timestamp", lower(l.platform) AS platform,
       l.properties, CAST(timezone('UTC', l."timestamp") AS DATE) AS event_date, t.category
FROM latest l JOIN event_types t ON t.event_type = l.event_type
WHERE l.user_id IS NOT NULL AND l."timestamp" IS NOT NULL
  AND NOT coalesce(t.retired_at <= l."timestamp", false)
  AND l.event_value BETWEEN 1 AND 100
