"""Preparation of language-model training data: filtering, de-duplication, token counts, mixing and packing."""
