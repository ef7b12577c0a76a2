"""Persistent stores: the chunk table and its downstream indexes."""
