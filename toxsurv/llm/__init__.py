"""Corpus jobs for language-model training data: deduplication, extraction, filtering, search, tokens and packing.

Nothing else in the library imports this subpackage. Each module holds one operator; ``queries`` applies them to
a folder of tables.
"""
