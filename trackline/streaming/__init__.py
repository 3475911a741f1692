"""Structured Streaming versions of the telemetry ingest and of the gate and result models."""
