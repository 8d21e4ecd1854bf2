-- Every hour against the same hour of the seven days before, over a complete calendar of hours.
WITH typed AS (
  SELECT lower(regexp_replace(event_type, '^[\s\x{200B}]+|[\s\x{200B}]+$', '', 'g')) AS event_type, date_trunc('hour', "timestamp"::TIMESTAMP) AS hour
  FROM user_events WHERE "timestamp" IS NOT NULL),
counts AS (SELECT event_type, hour, count(*) AS n FROM typed WHERE event_type IN (SELECT event_type FROM event_types) GROUP BY ALL),
calendar AS (
  SELECT t.event_type, unnest(generate_series((SELECT min(hour) FROM counts), TIMESTAMP '2026-11-15 23:00:00', INTERVAL 1 HOUR)) AS hour
  FROM event_types t),
baseline AS (
  SELECT c.event_type, c.hour, avg(coalesce(b.n, 0)) AS expected, stddev_pop(coalesce(b.n, 0)) AS spread, count(b.n) AS days
  FROM (SELECT *, unnest(range(1, 8)) AS back FROM calendar) c
  LEFT JOIN counts b ON b.event_type = c.event_type AND b.hour = c.hour - to_days(c.back::INT) GROUP BY ALL)
SELECT b.event_type, b.hour::TIMESTAMPTZ AS hour, coalesce(c.n, 0) AS events, expected,
       (coalesce(c.n, 0) - expected) / greatest(spread, sqrt(expected)) AS deviation,
       abs((coalesce(c.n, 0) - expected) / greatest(spread, sqrt(expected))) > 3 AS is_anomaly
FROM baseline b LEFT JOIN counts c ON c.event_type = b.event_type AND c.hour = b.hour WHERE days >= 5
