"""Readers and writers: Parquet tables, delimited message files, JSON posts."""
