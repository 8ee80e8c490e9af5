"""Readers and writers for landed extracts, CSV exchange files, raw records and Parquet tables."""
