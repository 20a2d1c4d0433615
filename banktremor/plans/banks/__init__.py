"""Jobs that process bank-level quarterly filings."""
