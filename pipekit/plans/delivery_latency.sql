-- Delivery delay (broker time minus the payload's epoch-ms event time) per topic, partition and
-- broker-time date. A payload counts as timed when it is UTF-8 text holding a JSON object whose
-- timestamp is an integer, written as a JSON number or as a string of digits; 1800 s is the objective.
WITH m AS (
  SELECT topic, "partition", "timestamp" AS broker, try(decode(value)) AS text FROM topic_messages
), p AS (
  SELECT topic, "partition", broker,
         CASE WHEN regexp_matches(text, '^[ \t\n\r\f\v]*\{') AND json_valid(text)
              THEN json_extract_string(text, '$.timestamp') END AS ts_text
  FROM m
), d AS (
  SELECT topic, "partition", broker,
         CASE WHEN regexp_full_match(ts_text, '-?[0-9]+')
              THEN (epoch_us(broker) - try_cast(ts_text AS BIGINT) * 1000) / 1000000.0 END AS delay
  FROM p
)
SELECT topic, "partition", CAST(broker AS DATE) AS delivery_date,
       count(*) AS messages,
       count(delay) AS timed_messages,
       avg(delay) AS mean_delay_seconds,
       max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay < 0) AS ahead_messages,
       count(*) FILTER (WHERE delay > 1800) AS over_sla_messages,
       CASE WHEN count(delay) > 0 THEN (count(*) FILTER (WHERE delay > 1800)) / count(delay) END AS over_sla_share
FROM d
GROUP BY ALL
