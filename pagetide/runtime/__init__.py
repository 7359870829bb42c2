"""Spark runtime utilities for all jobs: sessions, shared folders, scratch space and sizing."""
