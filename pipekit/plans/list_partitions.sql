-- Partitions of landing_records by source_system and UTC event date, with row counts.
SELECT source_system, CAST(epoch_ms("timestamp") AS DATE) AS event_date, count(*)::BIGINT AS "rows"
FROM landing_records
GROUP BY ALL
