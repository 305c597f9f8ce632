"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own options; ``jobs`` applies them to
the tables of a folder.  The operators run on documents (an id and a text),
web pages or logged conversations, and none of them is used by the warehouse.
"""
