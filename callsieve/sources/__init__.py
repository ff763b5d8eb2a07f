"""Data sources and sinks: topics, landing folders, tables and scratch space."""
