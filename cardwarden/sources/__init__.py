"""Readers and writers for incoming files, warehouse tables, the Spark catalog and relational databases."""
