"""Batch jobs. Each job is a pure DataFrame function plus a ``*_job(spark, root)`` entry point
that reads the tables stored as ``<root>/<table>.parquet`` and writes below the session's
shared checkpoint folder."""
