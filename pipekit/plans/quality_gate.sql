-- Fail-fast rules of the landing job and their violation counts.
WITH s AS (
  SELECT count(*) FILTER (WHERE id IS NULL) AS n_id, count(*) FILTER (WHERE "timestamp" IS NULL) AS n_ts,
         count(*) FILTER (WHERE source_system IS NULL) AS n_ss,
         count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS dup
  FROM landing_records
)
SELECT 'not_null_id' AS rule, n_id::BIGINT AS violations, n_id = 0 AS passed FROM s
UNION ALL SELECT 'not_null_timestamp', n_ts::BIGINT, n_ts = 0 FROM s
UNION ALL SELECT 'not_null_source_system', n_ss::BIGINT, n_ss = 0 FROM s
UNION ALL SELECT 'unique_id', dup::BIGINT, dup = 0 FROM s
