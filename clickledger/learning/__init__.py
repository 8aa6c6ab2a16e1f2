"""Data-driven attribution, scoring and forecasting models."""
