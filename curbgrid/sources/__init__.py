"""Data sources and sinks: input tables, files and job output tables."""
