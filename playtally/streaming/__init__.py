"""Structured Streaming jobs. Each stores its checkpoint, state and output under one directory."""
