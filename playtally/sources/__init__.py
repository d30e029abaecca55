"""Data sources and storage: tables, topics, stores and scratch space."""
