"""Operators that prepare large document corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``): quality rules, deduplication, mixing, sharding, tokenising and scoring.
``jobs`` applies them to a folder of landed tables. Nothing outside this subpackage imports it.
"""
