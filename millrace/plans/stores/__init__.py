"""Daily store sales: data quality checks, lag features, forecasts and backtests."""
