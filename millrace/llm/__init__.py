"""Training data preparation for language models: extraction, filtering, deduplication, tokenisation and packaging.

This subpackage depends on the rest of the library, but not the other way round.
"""
