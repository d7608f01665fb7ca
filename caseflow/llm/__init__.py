"""Preparation of text corpora for language-model training.

Every module holds one operation on DataFrames of documents, vectors or web
pages; ``queries`` applies each of them to the standard tables.  Nothing
outside this package imports it.
"""
