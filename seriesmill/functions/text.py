"""String trimming, null defaults and credential masking."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace

NOT_AVAILABLE = "N/A"
MASK = "***"

# Characters trimmed by browser forms: ASCII tab through carriage return, the byte order mark and Unicode separators.
_PADDING_PATTERN = r"[\t-\r\x{FEFF}\p{Z}]"
_CREDENTIAL_PATTERN = r"(?i)(api_key=)[A-Za-z0-9_-]+"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only plain spaces."""
    return regexp_replace(
        text,
        rf"\A{_PADDING_PATTERN}++|(?<!{_PADDING_PATTERN}){_PADDING_PATTERN}++\z",
        "",
    )


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def or_not_available(text: Column) -> Column:
    """Replace null with ``N/A``."""
    return coalesce(text, lit(NOT_AVAILABLE))


def redacted(text: Column | str) -> Column:
    """Mask the value of every ``api_key=`` parameter."""
    return regexp_replace(text, _CREDENTIAL_PATTERN, f"$1{MASK}")
