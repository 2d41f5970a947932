"""Data I/O: schema definitions, input tables, providers and persisted tables."""
