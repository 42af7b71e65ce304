"""Preparation of text corpora: filtering, deduplication, tokens, packing and search."""
