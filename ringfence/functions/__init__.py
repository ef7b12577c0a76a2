"""Column expressions for text, vectors, JSON, templates and access rules."""
