"""Operators for preparing language-model training data: filters, duplicates, models, mixing and token ids."""
