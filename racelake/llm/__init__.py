"""Preparing text for language-model training: filtering, deduplication, sanitising, encoding.

Nothing else in the library imports this subpackage.
"""
