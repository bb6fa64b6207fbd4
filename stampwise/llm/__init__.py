"""Preparation of text corpora for language-model training.

Each module is one operator on DataFrames; ``queries`` applies them to the tables under a folder. Nothing outside
this subpackage imports it.
"""
