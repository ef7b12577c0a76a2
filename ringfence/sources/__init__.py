"""Readers and writers: input tables, chunk CSV files, request files, documents and stored tables."""
