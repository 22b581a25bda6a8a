"""Corpus operators: search over embeddings, near duplicates, language, quality, toxicity,
tokenization, mixing and URL filtering for training-data tables."""
