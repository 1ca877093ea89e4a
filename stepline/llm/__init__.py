"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package.  ``jobs`` holds the ready-made
jobs ``(spark, data_dir) -> DataFrame``; every other module is one operator, or a
helper that several operators share (``text``, ``subwords``, ``storage``, ``links``).
"""
