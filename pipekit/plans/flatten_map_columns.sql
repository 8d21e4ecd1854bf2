-- Landing records with one column per data key and the metadata fields.
SELECT id, "timestamp", source_system,
       data['entity_type'] AS data_entity_type, data['value'] AS data_value, data['field1'] AS data_field1,
       data['field2'] AS data_field2, data['channel'] AS data_channel, data['note'] AS data_note,
       metadata.version AS metadata_version, metadata.ingestion_time AS metadata_ingestion_time
FROM landing_records
