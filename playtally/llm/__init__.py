"""Operators that turn a large table of documents into training data for language models."""
