"""Data sources and sinks: the feed, Parquet folders, the store and databases."""
