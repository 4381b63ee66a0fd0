"""Streams that maintain one row per key."""
