"""Multi-step jobs that write to warehouse tables: staging, loading, reporting and the daily run."""
