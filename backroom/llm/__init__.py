"""Preparation of text corpora for language-model training: scoring, line and
document de-duplication, quality rules, tokenizing, search, source mixing and
web archives. Nothing outside this package imports it."""
