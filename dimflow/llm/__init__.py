"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator; ``queries`` applies them to whole tables.
Nothing else in the library imports this package.
"""
