"""Structured Streaming jobs that incrementally update tables from requests and order lines."""
