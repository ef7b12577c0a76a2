"""DataFrame transformations that use the standard chunk column names."""
