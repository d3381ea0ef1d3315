"""Readers and writers for input tables, raw files, Parquet datasets and warehouse tables.

Paths can be any Hadoop-compatible URI.
"""
