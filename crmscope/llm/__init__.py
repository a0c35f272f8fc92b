"""Preparing text for language-model training: near-duplicates, languages, mixing, tokens, quality, URLs, privacy."""
