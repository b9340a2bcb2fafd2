"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents; ``jobs`` applies them
to the tables of a folder. Nothing else in the library depends on this package.
"""
