"""Preparation of training text: quality, duplicates, leaks, licences, chat
formatting and packing, as Spark jobs over a ``documents`` table.

Every operator takes and returns DataFrames; ``queries`` applies each one to
the tables of a folder.
"""
