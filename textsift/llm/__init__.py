"""Operators for preparing language-model training data: cleaning, de-duplication, mixing and tokenizing."""
