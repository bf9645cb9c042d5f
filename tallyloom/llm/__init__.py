"""Text corpus preprocessing for language model training. See ``README.md`` in this package for a guide.

A *documents* table has an integer ``doc_id`` and a ``text`` column; some operators also read a source or language.
"""
