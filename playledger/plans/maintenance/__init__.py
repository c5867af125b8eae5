"""Individual maintenance operations on the stored tables."""
