"""Short queries for common business questions, which also serve as templates for new ones.

Each query is read-only and uses the database in ``store_dir``, falling back to the raw feeds for
any missing table.
"""
