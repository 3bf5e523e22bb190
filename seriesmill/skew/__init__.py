"""Utilities for balancing work across tasks and handling data skew."""
