"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator with a general interface, and a job that applies
it to the tables of a data folder. Nothing outside this package imports it.
"""
