"""Backfill jobs: source table transformations and their execution modes."""
