"""Models trained on the stored tables: segments, levels, recommendations and anomalies."""
