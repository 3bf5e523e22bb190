"""Analytics for series summaries, computed without an LLM: trends, notable values, patterns and gaps.

Functions take the current rows or the points from ``operators.observations``. See that module for why it is safe to
process all of a series' points in one task.
"""
