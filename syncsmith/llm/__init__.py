"""Corpus preparation for language-model training: extraction, de-duplication, filtering, encoding."""
