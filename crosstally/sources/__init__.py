"""Data sources and sinks: files, databases and stored tables."""
