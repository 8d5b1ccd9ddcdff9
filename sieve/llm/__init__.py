"""Preparing text corpora for language-model training.

Operators take DataFrames and return DataFrames; ``jobs`` applies them to the
tables of a data folder. Heavy per-text work runs in Arrow-batched functions
or built-in expressions, and everything that compares documents with each
other is a shuffle on narrow keys.
"""
