"""Structured Streaming jobs that keep silver and delivery KPIs current from incremental feed batches."""
