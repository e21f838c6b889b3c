"""Models that estimate values missing from the sources, fitted with Spark aggregations and MLlib."""
