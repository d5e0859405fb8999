"""Reusable DataFrame operators: shares, top-k, positions, percentiles, graphs, merges."""
