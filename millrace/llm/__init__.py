"""Preparing text corpora for language-model training.

One module per operator; ``jobs`` applies them to whole tables of a data
folder.  Operators take and return DataFrames and carry every input column
through, so they chain.
"""
