"""Trend analysis across sessions."""
