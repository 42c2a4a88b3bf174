"""Wrist-sensor analytics on Apache Spark: loading, features, reports, streams and models."""

__version__ = "0.1.0"
