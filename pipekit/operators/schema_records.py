"""Declared record schemas of the landing and curated zones (Avro ``.avsc`` JSON)."""

LANDING_AVSC = {
    "type": "record", "name": "LandingRecord", "namespace": "pipekit.landing",
    "fields": [
        {"name": "id", "type": "string"},
        {"name": "timestamp", "type": "long"},
        {"name": "source_system", "type": "string"},
        {"name": "data", "type": {"type": "map", "values": "string"}, "default": {}},
        {"name": "metadata", "default": None, "type": ["null", {
            "type": "record", "name": "Metadata",
            "fields": [{"name": "version", "type": "string"}, {"name": "ingestion_time", "type": "long"}]}]},
    ],
}

CURATED_AVSC = {
    "type": "record", "name": "CuratedRecord", "namespace": "pipekit.curated",
    "fields": [
        {"name": "id", "type": "string"},
        {"name": "date", "type": "string"},
        {"name": "entity_type", "type": {"type": "enum", "name": "EntityType", "symbols": ["TYPE_A", "TYPE_B", "TYPE_C"]}},
        {"name": "metrics", "type": {"type": "record", "name": "Metrics", "fields": [
            {"name": "count", "type": "long"}, {"name": "sum", "type": "double"}, {"name": "avg", "type": "double"}]}},
        {"name": "attributes", "type": {"type": "map", "values": "string"}},
        {"name": "processing_metadata", "type": {"type": "record", "name": "ProcessingMetadata", "fields": [
            {"name": "pipeline_version", "type": "string"}, {"name": "processed_at", "type": "long"},
            {"name": "source_count", "type": "long"}]}},
    ],
}
