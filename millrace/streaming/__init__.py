"""Structured Streaming jobs that incrementally update a table as Parquet files arrive in a folder.

Each call processes the files added since the previous run and returns the table, so it can be scheduled at any
interval. A job can be interrupted at any point without data loss or double counting.
"""
