-- event_value outside 1..100 (NULL reported apart).
SELECT 'event_value' AS "column", 1.0::DOUBLE AS min_value, 100.0::DOUBLE AS max_value,
       count(*) FILTER (WHERE event_value < 1 OR event_value > 100)::BIGINT AS out_of_range,
       count(*) FILTER (WHERE event_value IS NULL)::BIGINT AS nulls
FROM user_events
