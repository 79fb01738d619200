"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on plain DataFrames; ``queries`` applies them to
the tables ``documents``, ``pages``, ``labels`` and ``embeddings``.
"""
