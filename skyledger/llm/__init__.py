"""Preparing text corpora for language-model training: deduplication,
decontamination, scoring, extraction, packing and chat formatting."""
