"""Operators that prepare a text corpus for language-model training.

Every operator takes and returns Spark DataFrames. ``queries`` applies them to the
stored tables; nothing else in the library depends on this subpackage.
"""
