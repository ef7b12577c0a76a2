"""Embedding and chat models: offline stubs, adapters for hosted models, and models trained on the data."""
