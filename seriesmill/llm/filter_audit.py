"""Audit filter interactions: removals, redundant failures and labelled rows lost under every filter order.

Each filter is materialized as a table of failing IDs, so the texts are read once regardless of the number of orders.
The rows that pass a prefix of an order depend only on its set of filters, represented as a bitmask. Five filters
therefore need 32 prefixes rather than 600 steps, all computed by one chain of anti-joins. Semi-joins then find the
removals, redundant failures and losses. All these joins use ``doc_id`` as the join key, so the per-prefix rows are
never shuffled.
"""

import json
from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    sequence,
    sha2,
    unhex,
    when,
)

from seriesmill.storage.files import write_records
from seriesmill.storage.scratch import checkpoint_and_compact

MAX_FILTERS = 7

_STEP_KEYS = ["part", "prefix", "bit"]


class DuplicateFilter(NamedTuple):
    """Filter that rejects a document if one with a lower ``doc_id`` has the same string ``key``. Null keys pass."""

    key: Column


def store_failing_ids(
    documents: DataFrame, filters: Mapping[str, Column | DuplicateFilter], folder: str
) -> dict[str, DataFrame]:
    """Write each filter's failing ``doc_id`` values to ``folder/NAME`` from a single scan, and return those tables.

    A filter is either a failure predicate (null passes) or a :class:`DuplicateFilter`. Texts are evaluated in full,
    regardless of length. Rows with the same ``doc_id`` form one document, which fails if any of its rows does and is
    never a duplicate of itself. Rows with a null ``doc_id`` are dropped, other columns are untouched, and empty input
    produces empty tables.
    """
    rule_columns = {name: f"fact_{i}" for i, name in enumerate(filters)}
    valid_docs = documents.where(col("doc_id").isNotNull())
    evaluated = checkpoint_and_compact(
        valid_docs.select(
            "doc_id",
            *(
                _rule_to_column(filters[name]).alias(column)
                for name, column in rule_columns.items()
            ),
        )
    )
    tables = {}
    for name, column in rule_columns.items():
        failing = (
            _find_duplicates(evaluated, column)
            if isinstance(filters[name], DuplicateFilter)
            else evaluated.where(column)
        )
        tables[name] = write_records(
            failing.select("doc_id").distinct(), f"{folder}/{name}"
        )
    return tables


def audit_filters(
    documents: DataFrame,
    failing: Mapping[str, DataFrame],
    labelled: Mapping[str, DataFrame],
    part: str,
    separator: str = ">",
) -> DataFrame:
    """Return one row per value of the ``part`` column, filter order and 1-based ``step``, including zero counts.

    ``failing`` and ``labelled`` map each filter and label to a table of ``doc_id`` values. ``filter_order`` joins the
    filter names with ``separator``, and ``filter`` names the step's filter. The document counts for each part are:

    - ``kept``: remaining after the step.
    - ``removed``: removed by the step. ``LABEL_lost`` counts those with the given label.
    - ``redundant``: failing the step's filter but already removed by an earlier step.
    - ``unique_fails``: failing only this filter.
    - ``shapley``: removed by this filter, summed over all orders (its Shapley value times the number of orders).

    A null part is treated as an empty string. Rows are deduplicated by ``doc_id``, keeping the minimum part. Null,
    duplicate and unmatched IDs have no effect. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= len(failing) <= MAX_FILTERS:
        raise ValueError(f"An audit of all orders takes 1 to {MAX_FILTERS} filters")
    unique_docs = (
        documents.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(coalesce(col(part).cast("string"), lit(""))).alias("part"))
    )
    tables = {1 << i: table for i, table in enumerate(failing.values())}
    failures = reduce(
        DataFrame.union, (_tag_failures(table, bit) for bit, table in tables.items())
    )

    passing = unique_docs.withColumn("prefix", _all_prefixes(len(tables)))
    for bit, table in tables.items():
        passing = _join_failures(
            passing, _tag_failures(table, bit), "left_anti", "prefix"
        )
    step_inputs = _with_next_filter(passing, list(tables))
    removals = _join_failures(step_inputs, failures, "left_semi", "bit")
    failed = _join_failures(
        unique_docs.withColumn("bit", explode(lit(list(tables)))),
        failures,
        "left_semi",
        "bit",
    )
    failed = failed.withColumn("prefix", _all_prefixes(len(tables))).where(
        ~_masks_overlap("prefix", "bit")
    )
    metric_dfs = {
        "kept": _join_failures(step_inputs, failures, "left_anti", "bit"),
        "removed": removals,
        "redundant": _join_failures(failed, failures, "left_semi", "prefix"),
    }
    for label, ids in labelled.items():
        metric_dfs[f"{label}_lost"] = removals.join(
            ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
        )

    steps = (
        unique_docs.select("part")
        .distinct()
        .select("part", inline(_steps(list(failing), separator)))
    )
    report = steps.join(_count_by_step(metric_dfs), _STEP_KEYS, "left").fillna(
        0, list(metric_dfs)
    )
    filter_window = Window.partitionBy("part", "bit")
    is_last_step = col("step") == len(tables)
    kept, removed, redundant, *lost = metric_dfs
    return report.select(
        *("part", "filter_order", "step", kept, removed, redundant),
        F.max(when(is_last_step, col(removed)))
        .over(filter_window)
        .alias("unique_fails"),
        *lost,
        F.sum(removed).over(filter_window).alias("shapley"),
        "filter",
    )


def _rule_to_column(rule: Column | DuplicateFilter) -> Column:
    return unhex(sha2(rule.key, 256)) if isinstance(rule, DuplicateFilter) else rule


def _find_duplicates(df: DataFrame, digest_column: str) -> DataFrame:
    """Return the rows whose digest also occurs with a lower ``doc_id``.

    The join key includes the ID to avoid skew from heavily duplicated texts.
    """
    digests = df.select("doc_id", digest_column).dropna()
    return digests.join(
        digests.groupBy(digest_column).agg(F.min("doc_id").alias("doc_id")),
        digests.columns,
        "left_anti",
    )


def _tag_failures(ids: DataFrame, bit: int) -> DataFrame:
    return ids.select(col("doc_id").alias("failing_id"), lit(bit).alias("failed"))


def _join_failures(
    df: DataFrame, failures: DataFrame, how: str, mask_column: str
) -> DataFrame:
    """Join each row to its document's failures for the filters set in ``mask_column``.

    A shuffle hash join streams the per-prefix rows, whereas a sort-merge join would have to sort them.
    """
    join_condition = (col("doc_id") == col("failing_id")) & _masks_overlap(
        mask_column, "failed"
    )
    return df.join(failures.hint("shuffle_hash"), join_condition, how)


def _masks_overlap(left: str, right: str) -> Column:
    return col(left).bitwiseAND(col(right)) != 0


def _all_prefixes(n_filters: int) -> Column:
    return explode(sequence(lit(0), lit(2**n_filters - 2)))


def _with_next_filter(df: DataFrame, bits: list[int]) -> DataFrame:
    return df.withColumn("bit", explode(lit(bits))).where(
        ~_masks_overlap("prefix", "bit")
    )


def _count_by_step(metric_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by part, prefix and next filter, with one column per metric. Empty groups are omitted."""
    counts = (
        df.groupBy(*_STEP_KEYS).count().withColumn("measure", lit(name))
        for name, df in metric_dfs.items()
    )
    totals = (
        F.sum(when(col("measure") == name, col("count"))).alias(name)
        for name in metric_dfs
    )
    return reduce(DataFrame.unionByName, counts).groupBy(*_STEP_KEYS).agg(*totals)


def _steps(names: list[str], separator: str) -> Column:
    """Return every step of every filter permutation as a single array literal."""
    steps = [
        {
            "filter_order": separator.join(names[i] for i in order),
            "step": step_idx + 1,
            "filter": names[filter_idx],
            "prefix": sum(1 << i for i in order[:step_idx]),
            "bit": 1 << filter_idx,
        }
        for order in permutations(range(len(names)))
        for step_idx, filter_idx in enumerate(order)
    ]
    schema = "array<struct<filter_order string, step int, filter string, prefix int, bit int>>"
    return from_json(lit(json.dumps(steps)), schema)
