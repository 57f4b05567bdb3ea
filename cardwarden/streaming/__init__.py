"""Structured Streaming jobs that incrementally update warehouse tables.

Transactions can arrive days late and must still be processed, so no job drops late data with a watermark.
Each job function returns a ``DataStreamWriter``; the caller sets the trigger and starts the query. Each job stores
its tables and checkpoint under unique names, so multiple jobs can share a warehouse.
Lookup tables such as owners are snapshotted at job start; updated lookups passed on restart apply only to later rows.
"""
