"""Decoding of landed input lists and API responses."""
