"""Event-time analytics for shop clickstreams and web access logs, on PySpark."""

__version__ = "0.1.0"
