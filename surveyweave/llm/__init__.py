"""Corpus preparation for language-model training: deduplication, filters, scoring, mixing, tokenising."""
