"""A retail sales warehouse on PySpark: star schema, data cube, reports and incremental maintenance."""

__version__ = "0.1.0"
