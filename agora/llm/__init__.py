"""Preparing text corpora for training language models: search, deduplication, filtering, tokens."""
