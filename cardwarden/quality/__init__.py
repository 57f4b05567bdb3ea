"""Data-quality and load checks: constraints, reconciliation and run durations."""
