"""Clinic analytics reports. Each takes tables by name, materialized or lazily derived, and returns a DataFrame."""
