"""Reusable DataFrame steps: filters, aggregates, reshapes, numbering and grouped tests."""
