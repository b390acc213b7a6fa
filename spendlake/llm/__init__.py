"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. :mod:`spendlake.llm.queries` applies each to a directory of
tables, and :mod:`spendlake.llm.stages` wraps them as pipeline stages. Nothing else in the library
depends on this package.
"""
