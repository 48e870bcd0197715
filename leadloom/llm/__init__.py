"""Operators for preparing training text: search, tokenizing, filtering, joining and packing.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the tables of a
data folder. Nothing outside this package imports it.
"""
