"""Structured Streaming jobs.

Every job takes ``(spark, source, options)``. By default it processes all available data, stops, and
returns its output; see ``runner.StreamOptions`` to run it continuously or resume it.
"""
