"""Joins that salt their hot keys, and that spare a large table the shuffle when the other side is measured small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

from seriesmill.skew.hot_keys import estimate_salt_buckets
from seriesmill.skew.portions import get_partition_count

MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_BROADCAST_ROW = 48
_SALT = "_salt"


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    identity: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """``rows.join(table, on, how)`` for a ``table`` with few rows per key; ``how`` is inner or a left join.

    The rows of a hot key, null included, are scattered by the hash of their ``identity`` columns, and only
    that key's rows of ``table`` are copied to meet them. A caller that knows ``row_count`` spares small
    inputs the search for hot keys. So does one that has measured the table's :func:`broadcast_size` as
    ``table_bytes``, if that is small enough to broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if table_bytes is not None and table_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), keys, how)
    return salted_join(
        rows,
        table,
        keys,
        identity,
        estimate_salt_buckets(rows, keys, identity, row_count),
        how,
    )


def estimate_broadcast_bytes(columns: Sequence[str]) -> Column:
    """An aggregate for about how many bytes these columns would take in a broadcast."""
    text = concat_ws("", *(col(column).cast("string") for column in columns))
    return coalesce(F.sum(octet_length(text) + _BYTES_PER_BROADCAST_ROW), lit(0))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    identity: Sequence[str],
    pieces: Column | None,
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    """:func:`lookup` for a caller that has found the hot keys already, and perhaps the fewest ``tasks`` to use."""

    def joined(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        # The left side follows the right. If it were dealt too, a semi join would be moved ahead of that shuffle.
        return left.join(right.repartition(tasks, *on) if tasks else right, on, how)

    if pieces is None:
        return joined(rows, table, keys)
    scattered = rows.withColumn(_SALT, pmod(F.hash(*identity), pieces))
    copied = table.withColumn(_SALT, explode(sequence(lit(0), pieces - 1)))
    return joined(scattered, copied, [*keys, _SALT]).drop(_SALT)


def semi_join(
    rows: DataFrame, wanted: DataFrame, identity: Sequence[str] | None = None
) -> DataFrame:
    """The rows that agree with some row of ``wanted``, a list of any size, in all of its columns.

    A short list filters the scan without any shuffle. A long one is joined. Given ``identity``, that join is salted
    by it and runs in at least as many tasks as the number of rows calls for.
    """
    if (filtered := _try_broadcast_semi_join(rows, wanted)) is not None:
        return filtered
    if identity:
        keys, row_count = wanted.columns, rows.count()
        pieces = estimate_salt_buckets(rows, keys, identity, row_count)
        tasks = get_partition_count(rows.sparkSession, row_count)
        return salted_join(
            rows, wanted.distinct(), keys, identity, pieces, "left_semi", tasks
        )
    return rows.join(wanted.distinct(), wanted.columns, "left_semi")


def narrowed(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """A table about to be joined to ``wanted``: cut down to its keys if that takes no shuffle, else whole."""
    filtered = _try_broadcast_semi_join(table, wanted)
    return table if filtered is None else filtered


def _try_broadcast_semi_join(rows: DataFrame, wanted: DataFrame) -> DataFrame | None:
    """Measure the list now and broadcast it if it fits. Its range of keys also lets Parquet skip whole files."""
    keys = wanted.columns
    ranges = (array(F.min(key), F.max(key)).cast("array<string>") for key in keys)
    size, *bounds = wanted.agg(estimate_broadcast_bytes(keys), *ranges).first()
    if size > MAX_BROADCAST_BYTES:
        return None
    for key, ends in zip(keys, bounds):
        rows = rows.where(
            col(key).between(
                *(lit(end).cast(wanted.schema[key].dataType) for end in ends)
            )
        )
    return rows.join(broadcast(wanted), keys, "left_semi")
