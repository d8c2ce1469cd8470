"""Preparing text corpora for language-model training.

Each module is one operation on DataFrames of documents or web pages;
``queries`` applies them to a folder of Parquet exports.
"""
