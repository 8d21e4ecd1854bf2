"""Structured Streaming jobs: windowed event counts, message-log consumption, stream upsert,
publishing and redelivery removal. Every query has its own checkpoint folder."""
