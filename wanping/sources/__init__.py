"""Readers and writers: stored feeds, CSV/JSON files and versioned tables."""
