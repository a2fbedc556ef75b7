"""Operators for preparing language-model training corpora: filtering, deduplication, search, tokens and shards."""
