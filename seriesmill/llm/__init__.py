"""Text corpus preparation for language model training: filtering, deduplication, formatting and tokenization.

Nothing else in the library depends on this subpackage.
"""
