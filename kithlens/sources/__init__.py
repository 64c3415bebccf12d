"""Readers and writers for Parquet tables, delimited files, vocabularies and raw input lines."""
