"""Operators for building and cleaning text corpora for language models."""
