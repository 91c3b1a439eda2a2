"""Readers for article dumps, triple files, change feeds and Parquet snapshots."""
