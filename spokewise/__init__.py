"""Batch and streaming Spark jobs for bike-share feeds, JSON topics and job postings."""

__version__ = "0.2.0"
