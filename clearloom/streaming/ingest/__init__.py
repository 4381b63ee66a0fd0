"""Exactly-once ingestion of topic messages into tables."""
