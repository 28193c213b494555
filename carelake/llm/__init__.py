"""Preparation of text corpora for language models: one module per operator.

Every operator takes DataFrames and returns DataFrames; nothing else in the
library depends on this subpackage.
"""
