"""Preparation of text corpora for language-model training: filtering,
deduplication, decontamination, formatting and packing of documents."""
