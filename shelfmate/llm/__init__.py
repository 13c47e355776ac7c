"""Operators that turn a text corpus into training data for language models.

Each module implements one operator with a generic DataFrame interface. ``queries`` applies them to
the corpus tables with production settings. Nothing else in the library depends on this package.
"""
