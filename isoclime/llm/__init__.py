"""Operators that prepare text for training language models. See README.md in this directory.

A *documents* table has at least the columns `doc_id` and `text`. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
