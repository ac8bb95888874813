"""Spark jobs that compare technologies by hiring demand, discussion activity and search interest."""

__version__ = "0.1.0"
