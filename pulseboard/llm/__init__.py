"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies each one to a
folder of tables. Nothing else in the package imports this subpackage.
"""
