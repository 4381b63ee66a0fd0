"""Spark jobs for a payments platform: ingestion, reporting, entity graphs, governance and monitoring."""

__version__ = "0.1.0"
