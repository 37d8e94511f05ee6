"""Relational operators for the recommender, implemented as DataFrame transformations."""
