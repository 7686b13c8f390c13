"""Tests for docfill."""
