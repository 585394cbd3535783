"""Preparation of text corpora for training: deduplication, filters, mixing and packing."""
