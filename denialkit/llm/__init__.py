"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; ``jobs`` applies them to a folder of
tables.  Words are the runs of characters other than space and the ASCII controls
9 to 13 throughout.
"""
