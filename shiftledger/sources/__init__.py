"""Readers and writers: Parquet feeds, CSV exports and catalog namespaces."""
