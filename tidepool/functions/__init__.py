"""Reusable column expressions (parsing, hashing, vectors, stemming)."""
