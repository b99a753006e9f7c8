"""Preparing text corpora for training language models.

Each module holds one operator with its own interface on DataFrames;
``queries`` applies them to the tables of one folder.

Operators return the other columns of their input unchanged, whatever their names, except that
names beginning with an underscore are the operators' own.
"""
