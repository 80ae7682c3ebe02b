"""Data sources and sinks: REST endpoints, files, databases and stored tables."""
