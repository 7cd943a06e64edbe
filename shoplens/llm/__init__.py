"""Preparing text corpora for language-model training: filters, near-duplicates, tokens, packing and shards."""
