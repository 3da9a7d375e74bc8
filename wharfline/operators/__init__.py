"""Reusable DataFrame operators: latest-per-key, merges, keys, change feeds."""
