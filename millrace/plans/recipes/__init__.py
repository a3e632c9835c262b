"""Persisted feature pipelines (recipes) for the passenger, listing and store tables."""
