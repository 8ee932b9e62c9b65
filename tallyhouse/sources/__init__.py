"""Readers and writers: input tables, topics, keyed serving tables and JSON Lines files."""
