"""Operators that turn crawled pages and raw documents into training data for language models.

This subpackage is optional: the rest of the library never imports it.
"""
