"""Structured Streaming jobs that keep logs, alerts and master data up to date as feed files land."""
