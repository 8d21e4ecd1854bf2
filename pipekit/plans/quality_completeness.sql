-- Non-null share of every landing_records column against 0.95.
WITH r AS (
  SELECT 'id' AS "column", count(id) AS c, count(*) AS n FROM landing_records
  UNION ALL SELECT 'timestamp', count("timestamp"), count(*) FROM landing_records
  UNION ALL SELECT 'source_system', count(source_system), count(*) FROM landing_records
  UNION ALL SELECT 'data', count(data), count(*) FROM landing_records
  UNION ALL SELECT 'metadata', count(metadata), count(*) FROM landing_records
)
SELECT "column", CASE WHEN n = 0 THEN 0.0 ELSE c::DOUBLE / n END AS completeness,
       CASE WHEN n = 0 THEN 0.0 ELSE c::DOUBLE / n END >= 0.95 AS passed
FROM r
