"""Readers and writers: Parquet, CSV, JSON, Avro, JDBC and the message log."""
