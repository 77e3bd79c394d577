"""Spark jobs that turn a marketplace's order events into a lake, a star schema and reports."""

__version__ = "0.1.0"
