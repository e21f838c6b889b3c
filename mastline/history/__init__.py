"""Change history: effective-dated area codes, indicator corrections and station register snapshots."""
