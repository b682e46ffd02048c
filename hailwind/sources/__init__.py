"""Data sources and sinks: files, topics, web services and tables."""
