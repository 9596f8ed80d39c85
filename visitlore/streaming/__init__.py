"""Micro-batch sinks that keep stored tables in sync with a stream."""
