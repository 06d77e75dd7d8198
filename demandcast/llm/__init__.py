"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

Text operators take a DataFrame with ``doc_id`` and ``text``. Nothing else in the library imports this subpackage.
"""
