"""Corpus preparation for language models: cleaning, deduplication, tokenization."""
