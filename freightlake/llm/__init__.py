"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame. The module
``jobs`` applies the operators to the tables of a folder.
"""
