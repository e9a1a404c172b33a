"""PySpark validation, batch updates, streaming and reporting for relational business data."""

__version__ = "0.1.0"
