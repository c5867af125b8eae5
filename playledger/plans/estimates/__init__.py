"""Sketch-based approximations and machine learning estimates."""
