"""Analytical aggregations: fraud cases, card and city activity, and sketch-based approximations."""
