"""Reusable DataFrame operators: de-duplication, merges, comparison, graph loops."""
