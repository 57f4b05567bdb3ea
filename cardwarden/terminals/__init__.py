"""Maintenance, validation and lookups for the SCD Type 2 terminal history."""
