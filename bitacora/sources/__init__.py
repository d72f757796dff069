"""Data sources and sinks: worksheet templates, CSV, ``.xlsx`` files and incremental tables."""
