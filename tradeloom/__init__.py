"""Commerce analytics on Spark: validated loads, a star schema, marts, reports and streams."""

__version__ = "0.1.0"
