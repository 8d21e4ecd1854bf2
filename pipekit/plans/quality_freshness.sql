-- Newest landed record not after 2026-11-16 00:00 UTC, its age, future rows, within 24 h.
WITH t AS (SELECT epoch_ms(TIMESTAMP '2026-11-16 00:00:00') AS as_of_ms),
s AS (
  SELECT max("timestamp") FILTER (WHERE "timestamp" <= t.as_of_ms) AS newest_ms,
         count(*) FILTER (WHERE "timestamp" > t.as_of_ms) AS future_rows, any_value(t.as_of_ms) AS as_of_ms
  FROM landing_records, t
)
SELECT timezone('UTC', epoch_ms(newest_ms)) AS newest,
       floor((as_of_ms - newest_ms) / 1000)::BIGINT AS age_seconds,
       future_rows::BIGINT AS future_rows,
       coalesce(floor((as_of_ms - newest_ms) / 1000) <= 86400, false) AS passed
FROM s
