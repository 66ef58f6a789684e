"""Operators for preparing text, page and embedding corpora at scale.

Nothing else in the library imports this subpackage.
"""
