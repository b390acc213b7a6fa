"""Readers and writers for input tables, CSV and Parquet folders, topics and stored tables."""
