"""Preparation of text corpora for language-model training: scanning, filtering, de-duplication, mixing and packing."""
