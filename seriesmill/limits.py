"""Size and rate limits for fetches, previews and summaries."""

MAX_ID_LENGTH = 100

FETCH_LIMIT = 100
PREVIEW_ROWS = 20
SUMMARY_ROWS = 10

NEWEST_FIRST = "desc"
OLDEST_FIRST = "asc"
SORT_ORDERS = (NEWEST_FIRST, OLDEST_FIRST)

CALLS_PER_MINUTE = 120
CALLS_PER_FETCH = 2
CALL_TIMEOUT_SECONDS = 30


def check_selection(limit: int, sort_order: str) -> None:
    """Raise ``ValueError`` for an invalid limit or sort order, so that a fetch fails before any work starts."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    if sort_order not in SORT_ORDERS:
        raise ValueError(f"sort_order must be one of {SORT_ORDERS}, not {sort_order!r}")
