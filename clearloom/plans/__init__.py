"""Batch jobs, one package per business domain.

In each package, ``jobs.py`` holds the entry points, which take ``(spark, data_dir)`` and return a
DataFrame. The other modules implement the business logic as DataFrame transformations.
"""
