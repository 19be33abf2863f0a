"""Warehouse jobs: dimensions, fact and bridges, reports, checks, refresh."""
