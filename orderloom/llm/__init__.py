"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes DataFrames and returns DataFrames
with its full results (scores, spans, token ids, classes).  ``queries`` applies
them to whole tables in a folder.  Nothing outside this subpackage imports it.
"""
