"""Preparation of language-model training data, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables.  Nothing outside this subpackage imports it.
"""
