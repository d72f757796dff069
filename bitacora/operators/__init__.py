"""Reusable ``DataFrame -> DataFrame`` transformations used to compose the plans."""
