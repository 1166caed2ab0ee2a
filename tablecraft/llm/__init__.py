"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from a DataFrame of documents to a
DataFrame of decisions, scores, spans or ids.  ``jobs`` applies them to the
``documents`` table of a data folder.  Nothing outside this package uses it.
"""
