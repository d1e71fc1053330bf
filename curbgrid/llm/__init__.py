"""Prepare text for training language models: filter, deduplicate, tokenize and shard a corpus.

Operators take a DataFrame of documents with a ``text`` column and, where documented, a ``doc_id``.
Unless stated otherwise, they preserve all input rows and columns and append their output columns. An
output column replaces an input column of the same name; no other names can collide. Empty input
produces empty output.

The rest of the library does not depend on this package.
"""
