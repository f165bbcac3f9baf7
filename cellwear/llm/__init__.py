"""Operators that prepare a text corpus for training language models. See README.md in this folder.

Nothing else in the library depends on this package.
"""
