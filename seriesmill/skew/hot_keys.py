"""Detection of hot keys that would overload a single task."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, lit, pmod, when, xxhash64

from seriesmill.session import get_shuffle_partitions

HOT_KEY_ROWS = "spark.seriesmill.hotKeyRows"
HOT_KEY_SHARE = "spark.seriesmill.hotKeyShare"

_DEFAULT_HOT_KEY_ROWS = 10_000
_SAMPLE_ROWS_PER_HOT_KEY = 50
_SALT_BUCKETS_PER_SHARE = 4


def estimate_salt_buckets(
    df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str] | None = None,
    row_count: int | None = None,
    tasks: int = 1,
) -> Column | None:
    """Return an expression over ``keys`` giving each key's salt bucket count, or None if there are no hot keys.

    Key counts are estimated eagerly from a sample, which affects only partitioning, never results. If ``identity``
    (the columns that identify a row within a key) is given, rows are sampled by its hash, a filter Spark can push
    below an upstream aggregation. At most ``1 / min_share`` keys can be hot, and only their hashes are collected.
    No job runs if ``row_count`` is known and too low for any key to be hot. Pass ``tasks`` when using more
    partitions than the session's shuffle setting, since each task then has a smaller share of the rows.
    """
    min_rows = _get_hot_key_min_rows(df.sparkSession)
    min_share = _get_hot_key_min_share(df.sparkSession, tasks)
    if row_count is not None and row_count < min_rows:
        return None
    stride = max(1, min_rows // _SAMPLE_ROWS_PER_HOT_KEY)
    sample_df = (
        df.where(pmod(xxhash64(*identity), stride) == 0)
        if identity
        else df.sample(1 / stride, seed=0)
    )
    key_hash = xxhash64(*keys)
    key_counts = dict(
        sample_df.rollup(key_hash.alias("key_hash"))
        .agg((count("*") * stride).alias("size"))
        .where(col("size") >= min_rows)
        .orderBy(desc("size"))
        .take(int(1 / min_share) + 1)
    )
    total_rows = key_counts.pop(None, 0)
    # Round up to powers of two so each row needs only a few set lookups, regardless of the number of hot keys.
    tiers = defaultdict(list)
    for hash_value, key_rows in key_counts.items():
        if skew_factor := int(key_rows / (min_share * total_rows)):
            tiers[_SALT_BUCKETS_PER_SHARE * 2 ** skew_factor.bit_length()].append(
                hash_value
            )
    if not tiers:
        return None
    return coalesce(
        *(
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in tiers.items()
        ),
        lit(1),
    )


def is_hot_key(spark: SparkSession, key_rows: int, row_count: int, tasks: int) -> bool:
    """Return whether a key with ``key_rows`` of a table's ``row_count`` rows meets the hot key thresholds."""
    return key_rows >= max(
        _get_hot_key_min_rows(spark), _get_hot_key_min_share(spark, tasks) * row_count
    )


def _get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a hot key. Smaller keys are not worth splitting."""
    return int(spark.conf.get(HOT_KEY_ROWS, None) or _DEFAULT_HOT_KEY_ROWS)


def _get_hot_key_min_share(spark: SparkSession, tasks: int) -> float:
    """Return the minimum fraction of all rows for a hot key. Defaults to half the average share per task."""
    return float(
        spark.conf.get(HOT_KEY_SHARE, None)
        or 0.5 / max(tasks, get_shuffle_partitions(spark))
    )
