"""Operators for preparing language-model training text: dedup, tokens, shards, archives, screening."""
