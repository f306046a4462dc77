"""Clean, audited football league tables from recurring CSV deliveries, on Apache Spark."""

__version__ = "0.1.0"
