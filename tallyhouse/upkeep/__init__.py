"""Maintenance across all five databases: data-quality checks, deletes, file layout and rebuilds."""
