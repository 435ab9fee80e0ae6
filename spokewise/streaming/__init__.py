"""Micro-batch job execution and stateful streaming aggregations."""
