"""Spark reports, batch loads and streaming jobs for a delivery marketplace's contact centre."""

__version__ = "0.1.0"
