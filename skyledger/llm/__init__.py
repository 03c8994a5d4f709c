"""Operators that turn a raw text corpus into training data for language models.

Each operator is a module of DataFrame transformations, and `queries` applies them to a directory of tables.
Nothing else in the library depends on this package.

Operators that add columns overwrite any existing column of the same name and preserve all others.
"""
