"""Corpus preparation for language-model training data, as Spark jobs.

Operators take and return DataFrames; ``queries`` applies them to a folder of
tables. Nothing outside this package imports it.
"""
