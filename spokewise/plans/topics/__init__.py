"""Payload-agnostic topic ingestion and monitoring."""
