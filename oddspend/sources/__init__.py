"""Data sources and sinks: schemas, tables and the shared scratch directory."""
