"""Deterministic offline stub models, for testing a summary job without API costs."""

import hashlib

from seriesmill.models.base import TextModel


def checksum_model() -> TextModel:
    """Create a model that returns the MD5 of its prompt, to verify that responses are matched to the right requests."""
    return TextModel("checksum", lambda: _checksum)


def unreliable_model() -> TextModel:
    """Create a checksum model that fails for about 3 in 16 prompts, using one of three failure modes."""
    return TextModel("unreliable", lambda: _checksum_or_failure)


def fixed_model(response: str) -> TextModel:
    """Create a model that returns the same response for every prompt."""
    return TextModel(f"fixed-{_checksum(response)}", lambda: lambda prompt: response)


def _checksum(prompt: str) -> str:
    return hashlib.md5(prompt.encode(), usedforsecurity=False).hexdigest()


def _checksum_or_failure(prompt: str) -> str:
    checksum = _checksum(prompt)
    if checksum.startswith("0"):
        raise PermissionError("API key refused")
    if checksum.startswith("1"):
        raise RuntimeError("model busy")
    return "" if checksum.startswith("2") else checksum
