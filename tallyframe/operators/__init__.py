"""Reusable DataFrame operators: counting, ranking, lookups, positions, merges."""
