"""Operators for preparing language-model training data: cleaning, deduplication,
classification, tokenization, packing and vector search over document tables."""
