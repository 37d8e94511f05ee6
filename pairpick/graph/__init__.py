"""Algorithms on the item graph, where edges connect items rated by the same user."""
