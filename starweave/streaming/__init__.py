"""Structured Streaming loads over landing folders of snapshot files."""
