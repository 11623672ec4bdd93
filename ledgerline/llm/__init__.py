"""Preparation of training text: duplicates, leaks, personal data, languages, tokens."""
