"""Yearly trend and diversity reports for first names."""
