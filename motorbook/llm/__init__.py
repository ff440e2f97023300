"""Preparing text corpora for training language models. README.md in this folder describes the operators.

Nothing else in the library depends on this package.
"""
