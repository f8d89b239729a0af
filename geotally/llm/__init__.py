"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of landed tables.  Nothing outside this package imports it.
"""
