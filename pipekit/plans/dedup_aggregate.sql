-- One row per landing record id: latest timestamp and number of non-null source systems.
SELECT id, max("timestamp") AS "timestamp", count(source_system)::BIGINT AS source_system
FROM landing_records
GROUP BY id
