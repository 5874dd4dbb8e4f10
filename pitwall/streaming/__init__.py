"""Continuous flattening of feed documents with Structured Streaming."""
