"""Similarity joins: nearest-neighbor search over trigram or vector indexes."""
