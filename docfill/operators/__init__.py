"""Reusable DataFrame operators, independent of wallet and invoice business logic."""
