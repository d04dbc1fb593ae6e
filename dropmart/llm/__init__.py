"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator over a table of documents, pages or vectors.
Nothing else in the library imports this package.
"""
