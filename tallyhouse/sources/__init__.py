"""Readers for raw input feeds and storage for job output tables."""
