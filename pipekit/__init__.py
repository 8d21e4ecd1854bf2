"""pipekit: DataFrame-in / DataFrame-out building blocks for clickstream and landing-zone pipelines.

Subpackages:
  functions  - column expressions (text canonicalisation, number parsing, UTC dates)
  sources    - readers and writers: Parquet, CSV, JSON, Avro, JDBC and the message log
  operators  - deduplication, data quality, schema conformance, versioned tables
  plans      - the batch jobs (landing, transform, integration, user analytics, ...)
  streaming  - Structured Streaming jobs (windowed counts, message log, stream upsert)
"""

__version__ = "0.1.0"
