"""Recommender analytics: item similarity, sessions, data quality and offline evaluation."""
