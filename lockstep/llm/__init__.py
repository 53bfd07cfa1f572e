"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface on DataFrames; ``queries`` applies them to
a folder of tables. Nothing else in the library imports this package.
"""
