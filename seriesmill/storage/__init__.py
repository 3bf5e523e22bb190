"""Output storage: published files, append-only tables with commits, and shared scratch space.

Nothing in this package overwrites or deletes a file.
"""
