"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from ``DataFrame`` to ``DataFrame``
with its own parameters, and next to it the query that applies the operator to
the ``documents`` (or ``embeddings``) table of a folder. Nothing else in the
library imports this subpackage.
"""
