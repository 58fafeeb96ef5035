"""Preparing text corpora for language-model training: filter, deduplicate, mix, pack and store.

Each module holds one operator with its general interface; ``jobs`` applies
them to the tables in a folder. Columns an operator does not name pass through
or are left out as its docstring says. Unless stated otherwise a document id
identifies a row, and a null text counts as an empty one.
"""
