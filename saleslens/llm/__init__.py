"""Preparing text corpora for language-model training: filtering, deduplication, audits and mixing."""
