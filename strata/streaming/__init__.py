"""Structured Streaming jobs that keep the lake current as deliveries land."""
