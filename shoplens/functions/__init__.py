"""Reusable Column expressions: exact measures, business rules, parsing."""
