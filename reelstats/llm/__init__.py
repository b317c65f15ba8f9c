"""Operators that prepare text for training language models: extraction, filtering, duplicates, search, tokens."""
