"""Preparing text corpora for language-model training: extraction, quality, deduplication, mixing, tokens."""
