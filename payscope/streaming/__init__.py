"""Incremental, restartable versions of ingestion, dispute updates, monthly performance
and velocity alerts, built on Structured Streaming's ``foreachBatch``."""
