"""Sinks that keep their output consistent when a job is interrupted or retried."""
