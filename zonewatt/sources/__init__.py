"""Data sources and sinks: input directories, stored tables and SQL databases."""
