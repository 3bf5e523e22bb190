"""Validation and normalization of series IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, upper, when

from seriesmill.functions.text import trimmed
from seriesmill.limits import MAX_ID_LENGTH

# Unicode letters and numbers, underscores and hyphens, with at least one letter or number.
_VALID_ID_PATTERN = r"\A[_-]*+[\p{L}\p{N}][\p{L}\p{N}_-]*+\z"
_BLANK_PATTERN = r"\A\p{IsWhite_Space}++\z"


def normalized_id(typed: Column) -> Column:
    """Trim and uppercase a user-entered ID."""
    return upper(trimmed(typed))


def is_valid_id(typed: Column) -> Column:
    """Check whether a raw ID is valid without normalization. Return null for a null ID."""
    return (length(typed) <= MAX_ID_LENGTH) & typed.rlike(_VALID_ID_PATTERN)


def id_rejection(typed: Column) -> Column:
    """Return the first rejection reason for a raw ID, or null if it is valid."""
    return (
        when(typed.isNull(), "missing")
        .when(typed == "", "empty")
        .when(length(typed) > MAX_ID_LENGTH, "too_long")
        .when(typed.rlike(_BLANK_PATTERN), "blank")
        .when(~typed.rlike(_VALID_ID_PATTERN), "bad_characters")
    )


def not_found_detail(series_id: Column | str) -> Column:
    """Build the error message for an unknown series ID."""
    return concat(lit("Series '"), series_id, lit("' not found"))
