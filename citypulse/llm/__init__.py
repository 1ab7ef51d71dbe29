"""Operators for preparing language-model training data at corpus scale.

Every module holds one operator on Spark DataFrames; ``reports`` applies each of them to the
tables of a corpus folder. Nothing else in the library imports this subpackage.
"""
