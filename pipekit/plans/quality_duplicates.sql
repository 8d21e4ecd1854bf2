-- Rows minus distinct key values (NULL one value) for three tables.
WITH s AS (
  SELECT 'landing_records' AS table_name, 'id' AS key_columns, count(*) AS n,
         count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS d FROM landing_records
  UNION ALL
  SELECT 'user_events', 'event_id', count(*),
         count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) FROM user_events
  UNION ALL
  SELECT 'profile_updates', 'change_id', count(*),
         count(DISTINCT change_id) + max(CASE WHEN change_id IS NULL THEN 1 ELSE 0 END) FROM profile_updates
)
SELECT table_name, key_columns, n::BIGINT AS "rows", (n - coalesce(d, 0))::BIGINT AS duplicates,
       CASE WHEN n = 0 THEN 0.0 ELSE (n - d)::DOUBLE / n END AS ratio
FROM s
