"""Readers and writers for Parquet tables, delimited text, JSON, archives, HTML, images and catalog tables."""
