"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
:mod:`linkrank.llm.jobs` applies them to the tables of a data folder.
"""
