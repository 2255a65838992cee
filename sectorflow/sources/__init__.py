"""Data sources and sinks: input tables, CSV files, persisted tables and scratch storage."""
