-- Landed rows of the 2026-11-16 run: required fields present, ingestion metadata added.
SELECT id, "timestamp", source_system, data, metadata,
       TIMESTAMPTZ '2026-11-16 00:00:00+00' AS ingestion_timestamp, DATE '2026-11-16' AS ingestion_date,
       'v1.0' AS pipeline_version
FROM landing_records
WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND source_system IS NOT NULL
