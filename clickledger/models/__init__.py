"""Data models as DataFrame transformations, from staged events to attributed purchases."""
