"""Spark jobs for analysing a static website's link graph, text, traffic and visitors."""

__version__ = "0.1.0"
