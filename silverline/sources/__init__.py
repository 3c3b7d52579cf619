"""Readers: stored tables, layers and raw landed files."""
