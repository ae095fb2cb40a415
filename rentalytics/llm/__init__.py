"""Preparation of language-model training text: filters, near-duplicate search, scoring and mixing."""
