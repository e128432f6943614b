"""Corpus preparation for language-model training: filtering, near and exact duplicates, archives, tokens, mixing."""
