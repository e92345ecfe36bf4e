"""Operators for preparing text corpora to train language models on.

Each module holds one operator as functions of DataFrames; ``queries`` applies
them to a folder of tables. Nothing outside this subpackage imports it.
"""
