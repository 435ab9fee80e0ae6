"""Bike station pipelines: occupancy snapshots, reported increments and derived analytics."""
