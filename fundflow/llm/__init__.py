"""Operators for preparing text corpora at scale.

Each module holds one operator with its own general interface; ``queries``
applies them to a data folder's tables with production parameters.  Nothing
outside this package imports it.
"""
