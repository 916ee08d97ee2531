"""Music listening analytics on Spark: ingestion, warehousing, reports and recommendations."""

__version__ = "0.1.0"
