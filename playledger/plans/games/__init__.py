"""Game ownership and playtime analytics."""
