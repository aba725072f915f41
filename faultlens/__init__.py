"""Failure analytics for compute-cluster task events, on Spark."""

__version__ = "0.1.0"
