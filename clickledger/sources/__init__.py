"""Declared schemas and readers for the daily export and the live feed."""
