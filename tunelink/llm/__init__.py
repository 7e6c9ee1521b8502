"""Preparing text corpora for training language models.

Every module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``); ``queries`` applies each of them
to the stored tables.
"""
