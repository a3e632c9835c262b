"""Extraction of stored archives of any size and content."""
