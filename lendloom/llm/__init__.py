"""Operators that turn a raw text corpus into training data. Nothing else in the library needs them.

Each operator reads only its configured input columns, so other columns can have any name.
"""
