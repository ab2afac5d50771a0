"""Data quality checks for missing values, unmatched join keys and totals that do not reconcile."""
