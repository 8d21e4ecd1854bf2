"""DataFrame operators: deduplication, data quality, schema conformance and versioned tables."""
