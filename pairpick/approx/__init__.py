"""Approximate jobs that reduce computation through bounded error or bound-based pruning."""
