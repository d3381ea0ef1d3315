"""Staging jobs that convert raw files to cleaned Parquet datasets."""
