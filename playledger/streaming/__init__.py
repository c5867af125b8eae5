"""Incremental Structured Streaming jobs that process data new since their last run, then stop.

Rows can arrive months late and must still be processed, so no watermark could bound Spark's state
store. State is kept in Parquet instead: a `Journal`, from which each micro-batch reads only the
part it needs, and tables to which it writes only the changed keys.
"""
