"""Incremental updates to a saved model and its published recommendations."""
