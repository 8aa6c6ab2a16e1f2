"""Data tests, diagnostics and monitors."""
