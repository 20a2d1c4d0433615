"""Year-ahead forecasting jobs."""
