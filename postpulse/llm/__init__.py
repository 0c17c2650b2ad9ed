"""Corpus preparation for language-model training: filtering, deduplication, tokenization, sharding and archiving.

Nothing else in the library depends on this package. `jobs` applies each operator to its input table.
"""
