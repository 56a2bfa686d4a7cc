"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the ``documents`` and ``conversations`` tables of a folder.
"""
