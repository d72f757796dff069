"""Structured Streaming queries that update tables incrementally as rows and files arrive.

Rows can arrive more than a year late and must never be dropped, so none of these queries sets a watermark.
"""
