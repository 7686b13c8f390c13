"""Cheap estimates for load planning, using sketches whose size is independent of the row count."""
