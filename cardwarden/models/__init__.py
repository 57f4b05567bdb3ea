"""Spark ML scoring models that complement the rule-based checks."""
