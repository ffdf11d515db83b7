"""Preparing text corpora for training: filtering, deduplication, redaction, mixing and tokenization."""
