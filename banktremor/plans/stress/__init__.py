"""The scored area-year panel and its downstream jobs."""
