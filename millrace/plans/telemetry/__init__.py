"""Vehicle telemetry: ingestion, tracks, acceleration and location clustering."""
