"""Fleet telemetry, post sentiment and taxi trip analytics on PySpark."""

__version__ = "0.1.0"
