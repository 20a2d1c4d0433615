"""Operators that turn a raw text corpus into training data for a language model.

The subpackage is optional: nothing else in the library imports it or requires the ``llm`` extra.
"""
