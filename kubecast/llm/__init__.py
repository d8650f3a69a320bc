"""Corpus operators for preparing language-model training text.

Each module holds one operator with its general interface and, at the end, the job that runs
it over the ``documents`` table of a folder.  Texts are processed whole, a null text counts as
empty, and only the columns an operator names are read, so extra columns never interfere.
"""
