"""Readers and writers: typed audit tables, raw JSON lines and document collections."""
