"""Jobs that use only the yearly bank fundamentals."""
