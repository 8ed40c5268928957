"""Readers and writers: source tables, the raw batch store, lookups, sinks."""
