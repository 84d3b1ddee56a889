"""Preparing text corpora for language-model training: duplicates, filters, mixing, tokens and vector search."""
