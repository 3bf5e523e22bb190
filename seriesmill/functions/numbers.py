"""Parse observation values from text and format them for prompts and reports."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bround,
    coalesce,
    concat,
    format_string,
    get,
    instr,
    length,
    lit,
    overlay,
    printf,
    regexp_replace,
    rpad,
    rtrim,
    sequence,
    substring,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
)

from seriesmill.functions.binding import let

# A bare cast would also accept '12d', '0x1p3' and 'NaN'.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Any decimal with this many significant digits round-trips through a normal double.
_SAFE_DIGITS = sys.float_info.dig
_ROUND_TRIP_DIGITS = 17


def is_finite(value: Column) -> Column:
    """Check whether a double is finite. NaN fails the comparison because Spark orders it above every number."""
    return F.abs(value) <= sys.float_info.max


def finite(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(is_finite(value), value)


def is_decimal_number(text: Column) -> Column:
    """Check whether the text is an ASCII decimal literal that is finite as a double, ignoring outer whitespace."""
    return text.rlike(_DECIMAL_PATTERN) & is_finite(text.try_cast("double"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal literal as a double, returning null for missing-value markers and invalid input."""
    return when(is_decimal_number(text), text.try_cast("double"))


def relative_change(value: Column, base: Column) -> Column:
    """Return the change from ``base`` as a fraction of its magnitude, or null if ``base`` is zero."""
    return try_divide(value - base, F.abs(base))


def exact_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string: ``1000.0``, ``31415926.5``, ``5e-05``.

    Only magnitudes below 1e-4 or at least 1e16 use scientific notation. Non-finite values return null.
    """
    text = value.cast("string")
    magnitude = F.abs(value)
    scientific = _format_scientific(value)
    fixed_point = regexp_replace(
        _format_fixed_point(text, scientific, 21), r"(?<=\d)0++\z", ""
    )
    return when(
        is_finite(value),
        when(_is_short(text) & ~text.contains("E"), text)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .otherwise(regexp_replace(scientific, r"\.?0*e", "e")),
    )


def display_text(value: Column) -> Column:
    """Format a value for display in reports: ``25,000``, ``-1,234.5``, ``0.063``.

    The shortest decimal form is rounded half away from zero to three places. Non-finite values return null.
    """
    scientific = _format_scientific(value)
    rounded = when(
        F.abs(value) < 1e34, _format_fixed_point(value.cast("string"), scientific, 3)
    ).when(is_finite(value), let(scientific, _expand_scientific))
    with_separators = regexp_replace(rounded, r"(?<=\d)(?=(?:\d{3})++\.)", ",")
    return rtrim(rtrim(with_separators, lit("0")), lit("."))


def _is_short(text: Column) -> Column:
    return length(text) <= _SAFE_DIGITS + len(".")


def _format_fixed_point(text: Column, scientific: Column, scale: int) -> Column:
    """Format the shortest decimal form to ``scale`` places. Before Java 19, a long ``text`` may have excess digits."""
    return (
        when(_is_short(text), text)
        .otherwise(scientific)
        .cast(f"decimal(38,{scale})")
        .cast("string")
    )


def _format_scientific(value: Column) -> Column:
    """Format as ``d.ddde+XX`` at the first precision that round-trips. The mantissa may have trailing zeros."""
    min_digits = when(F.abs(value) < sys.float_info.min, 1).otherwise(_SAFE_DIGITS)

    def keep_if_exact(text: Column) -> Column:
        return when(text.try_cast("double") == value, text)

    def find_exact(text: Column) -> Column:
        # Doubles are twice as far apart above a power of two, so a neighbour may round-trip when the nearest doesn't.
        return coalesce(
            keep_if_exact(text),
            *(let(_adjust_last_digit(text, step), keep_if_exact) for step in (1, -1)),
        )

    scales = sequence(min_digits - 1, lit(_ROUND_TRIP_DIGITS - 1))
    return get(
        array_compact(
            transform(
                scales, lambda scale: let(_round_scientific(value, scale), find_exact)
            )
        ),
        0,
    )


def _adjust_last_digit(scientific: Column, step: int) -> Column:
    """Add ``step`` to the last mantissa digit. Return null on a carry, which a lower precision already covers."""
    position = instr(scientific, "e") - 1
    digit = substring(scientific, position, 1).try_cast("int") + step
    return when(
        digit.between(0, 9), overlay(scientific, digit.cast("string"), position)
    )


def _round_scientific(value: Column, scale: Column) -> Column:
    """Format the value in scientific notation with ``scale`` decimal places.

    Java rounds twice when formatting whole numbers of 17 to 19 digits, so those are rounded as integers.
    """
    int_part = F.abs(value).try_cast("bigint")
    excess_digits = length(int_part.cast("string")) - 1 - scale
    digits = bround(
        int_part.cast("decimal(19,0)") / F.pow(10, excess_digits).cast("decimal(5,0)")
    ).cast("string")
    sign = when(value < 0, "-").otherwise("")
    mantissa = overlay(digits, lit("."), 2, 0)
    integer_rounded = format_string(
        "%s%se+%d", sign, mantissa, length(digits) - 1 + excess_digits
    )
    java_rounded = printf(format_string("%%.%de", scale), value)
    return when(int_part >= 10**16, integer_rounded).otherwise(java_rounded)


def _expand_scientific(scientific: Column) -> Column:
    """Expand an integer too large for Spark's decimal type to plain digits with a trailing decimal point."""
    mantissa = substring_index(scientific, "e", 1)
    exponent = substring_index(scientific, "e", -1).cast("int")
    width = instr(mantissa, ".") - 1 + exponent
    return concat(rpad(translate(mantissa, ".", ""), width, "0"), lit("."))
