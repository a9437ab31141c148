"""Runnable jobs. Each takes ``(spark, source)``, plus an ``output`` directory if it writes results.

A job module's ``*_sql`` counterpart holds equivalent DuckDB queries, which tests use as a reference implementation.
"""
