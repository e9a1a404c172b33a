"""Library domain: members, book inventory and loans."""
