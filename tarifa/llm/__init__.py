"""Operators that prepare large text and embedding corpora for model training."""
