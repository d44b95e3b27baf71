"""Prepare text corpora for language-model training: filters, deduplication, archives and token output.

Document operators read only the integer ``doc_id`` and string ``text`` columns, so additional columns
may have any name. Nothing else in the library depends on this package.
"""
