-- Daily metrics per user over the latest version of every event in history and live topic.
WITH live_text AS MATERIALIZED (
  SELECT topic, "partition", "offset", try(decode(value)) AS text FROM topic_messages),
live AS (
  SELECT topic, "partition" AS part, "offset" AS pos, text::JSON AS j
  FROM (SELECT * FROM live_text WHERE json_valid(text)) WHERE json_type(text) = 'OBJECT'),
both_sources AS (
  SELECT j->>'event_id' AS event_id, j->>'user_id' AS user_id, j->>'event_type' AS event_type,
         CASE WHEN regexp_full_match(j->>'event_value', '-?[0-9]+') THEN TRY_CAST(j->>'event_value' AS INT) END AS event_value,
         CASE WHEN regexp_full_match(j->>'timestamp', '-?[0-9]+') THEN epoch_ms(TRY_CAST(j->>'timestamp' AS BIGINT)) END AS event_time,
         1 AS live, topic, part, pos FROM live
  UNION ALL
  SELECT event_id, user_id, event_type, event_value, "timestamp"::TIMESTAMP, 0, NULL, NULL, NULL FROM user_events),
latest AS (
  SELECT * FROM both_sources WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time DESC NULLS LAST, live DESC, topic, part, pos,
    user_id DESC NULLS LAST, event_type DESC NULLS LAST, event_value DESC NULLS LAST) = 1)
SELECT user_id, event_time::DATE AS date, count(*) AS total_events, count(*) FILTER (event_type = 'purchase') AS purchase_count,
       avg(event_value) AS avg_event_value, max(event_value) AS max_event_value,
       min(event_time)::TIMESTAMPTZ AS first_event, max(event_time)::TIMESTAMPTZ AS last_event
FROM latest WHERE event_time IS NOT NULL GROUP BY ALL
