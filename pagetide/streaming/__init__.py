"""Structured Streaming jobs with exactly-once semantics when restarted from a checkpoint."""
