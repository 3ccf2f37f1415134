"""Operators that prepare text for training language models: filters, duplicate
removal, mixing, tokens, chat formatting, vector search and document scoring.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a data folder. Nothing else in the library depends on this package.
"""
