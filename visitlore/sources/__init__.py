"""Data sources and sinks: files, databases, streams and stored tables."""
