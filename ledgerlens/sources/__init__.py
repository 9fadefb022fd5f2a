"""Readers and writers: declared schemas, table loading, CSV and table sinks."""
