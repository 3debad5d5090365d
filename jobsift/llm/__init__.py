"""Corpus preparation for language-model training: one module per operation.

Every operation takes DataFrames and returns DataFrames, and each module ends
with a query over a folder of Parquet tables. Nothing else in the library
imports this subpackage.
"""
