"""Preparation of language-model training data: cleaning, de-duplication, mixing and output."""
