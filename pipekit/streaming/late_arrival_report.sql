-- Per event date: rows a one-row-per-trigger replay in arrival order would see behind the watermark
-- (newest earlier event time minus 2 minutes) and rows whose 1-minute window had already closed.
-- user_events_arrivals is user_events read with its file name (filename) and row index within the
-- file (file_row_number); arrival order is (filename, file_row_number).
WITH met AS (
  SELECT "timestamp" AS ts,
         max("timestamp") OVER (ORDER BY filename, file_row_number
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM user_events_arrivals
), flagged AS (
  SELECT ts, newest_before,
         coalesce(epoch_us(ts) < epoch_us(newest_before) - 120000000, false) AS late,
         coalesce(epoch_us(ts) - (epoch_us(ts) % 60000000 + 60000000) % 60000000 + 60000000
                  <= epoch_us(newest_before) - 120000000, false) AS closed
  FROM met
)
SELECT CAST(ts AS DATE) AS event_date,
       count(*) AS event_rows,
       count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE closed) AS closed_window_rows,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       max((epoch_us(newest_before) - epoch_us(ts)) / 1000000.0) FILTER (WHERE late) AS max_delay_seconds
FROM flagged
GROUP BY 1
