"""Preparation of text corpora for language-model training: filters, dedup, scans and mixing."""
