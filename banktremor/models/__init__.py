"""Model fitting and evaluation. Rows stay on the executors; only aggregates and parameters reach the driver."""
