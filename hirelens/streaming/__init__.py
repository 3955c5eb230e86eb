"""Resumable Structured Streaming refreshes."""
