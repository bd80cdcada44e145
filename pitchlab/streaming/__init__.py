"""Structured Streaming jobs that never drop late data or depend on micro-batch boundaries."""
