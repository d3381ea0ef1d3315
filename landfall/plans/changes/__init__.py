"""Incremental updates to stored tables from the change feeds, without a full rebuild."""
