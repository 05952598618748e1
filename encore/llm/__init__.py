"""Preparing text for training language models: quality, duplicates, privacy, mixing, tokens.

Nothing else in the library imports this package.
"""
