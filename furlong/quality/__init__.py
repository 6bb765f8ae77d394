"""Data quality reports for file deliveries, raw documents and historical data."""
