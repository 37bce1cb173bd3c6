"""Column expressions for timestamps, calendar features, JSON documents and missing values."""
