"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames with an id and a text column;
``queries`` applies them to the ``documents`` table of a data folder.
"""
