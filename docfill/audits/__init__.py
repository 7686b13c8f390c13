"""Read-only audits of the source tables and collections, run before and after a load."""
