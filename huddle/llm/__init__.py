"""Preparation of text for training language models: filters, deduplication,
decontamination, scores, sharding and tokenisation of a ``documents`` table."""
