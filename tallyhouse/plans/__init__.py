"""Execution utilities: lineage truncation, concurrent jobs and catalog registration."""
