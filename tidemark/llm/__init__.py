"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
corpus tables of a data folder. Nothing else in the library depends on this
package.
"""
