"""Corpus preparation for language-model training: scoring, filtering, deduplication, tokenizing and packing."""
