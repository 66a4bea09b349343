"""Operators for preparing text corpora for language-model training.

Every operator takes a table of documents (an id column and a text column) and
returns a DataFrame. Each module holds one operator and its query over a folder
of ``<table>.parquet`` tables.
"""
