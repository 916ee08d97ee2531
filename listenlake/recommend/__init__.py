"""Exact, explainable recommendations from listening history, tags and the artist graph."""
