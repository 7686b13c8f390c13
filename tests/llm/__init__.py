"""Tests for docfill.llm and the corpus pipeline."""
