"""Spark jobs that turn manually maintained medical-equipment spreadsheets into keyed tables and histories."""

__version__ = "0.1.0"
