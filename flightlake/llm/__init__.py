"""Preparing text corpora for language-model training: extraction, filtering, de-duplication, mixing, sharding."""
