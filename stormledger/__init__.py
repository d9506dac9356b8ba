"""Disaster recovery cost analytics on Spark: from raw feeds to reports and forecasts."""

__version__ = "0.1.0"
