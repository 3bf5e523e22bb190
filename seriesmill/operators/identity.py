"""Entity resolution for series IDs: renames, duplicate catalog entries and typos."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    overlay,
    reverse,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from seriesmill.functions.text import or_empty, trimmed
from seriesmill.limits import MAX_ID_LENGTH
from seriesmill.operators.components import connected_components
from seriesmill.operators.requests import get_requested_series
from seriesmill.schemas import ATTRIBUTES
from seriesmill.skew.joins import skew_join
from seriesmill.storage.scratch import checkpoint_with_metrics

RESOLVED = "resolved"
DANGLING = "dangling"
LOOP = "loop"

# Upper-casing turns one character into at most three, and an edit adds at most one more.
_MAX_SUGGESTION_LENGTH = 3 * MAX_ID_LENGTH + 1


def resolve_series_aliases(catalog: DataFrame) -> DataFrame:
    """Follow each series' ``reported_id`` to its final ID, and count the ``hops``.

    A path is resolved if it ends in the catalog, dangling if it ends at a missing ID, and a loop if it enters a
    cycle. Pointer jumping advances each pending path to its target's current endpoint, so a chain of ``n`` renames
    takes ``log n`` iterations. If an iteration completes no path, all remaining paths are loops.
    """
    renamed = catalog.where(_is_renamed()).select(
        "series_id", col("reported_id").alias("final_id")
    )
    targets = catalog.select(
        col("series_id").alias("final_id"), _is_renamed().alias("goes_on")
    )
    status = when(col("goes_on").isNull(), DANGLING).when(~col("goes_on"), RESOLVED)
    paths = skew_join(renamed, targets, "final_id", ["series_id"]).select(
        "series_id",
        status.alias("status"),
        "final_id",
        lit(1).cast("bigint").alias("hops"),
    )

    is_pending = col("status").isNull()
    pending_count = None
    while True:
        paths, metrics = checkpoint_with_metrics(paths, open=count_if(is_pending))
        if metrics["open"] in (0, pending_count):
            break
        pending_count = metrics["open"]
        next_hops = paths.select(
            "series_id", struct("status", "final_id", "hops")
        ).toDF("final_id", "next")
        advanced = skew_join(
            paths.where(is_pending),
            next_hops,
            "final_id",
            ["series_id"],
            "inner",
            pending_count,
        ).select(
            "series_id",
            "next.status",
            "next.final_id",
            (col("hops") + col("next.hops")).alias("hops"),
        )
        paths = paths.where(~is_pending).unionByName(advanced).repartition("series_id")

    final_paths = paths.select(
        "series_id",
        coalesce("status", lit(LOOP)).alias("status"),
        when(~is_pending, col("final_id")).alias("final_id"),
        when(~is_pending, col("hops")).cast("int").alias("hops"),
    )
    return final_paths.union(
        catalog.where(~_is_renamed()).select(
            "series_id", lit(RESOLVED), "series_id", lit(0)
        )
    )


def duplicate_series_groups(catalog: DataFrame) -> DataFrame:
    """Group series connected by reported IDs or matching descriptions, using their minimum ID as the group ID.

    Series that share a description are linked to their minimum ID rather than pairwise, and those that report
    the same ID are linked through that ID, so each series contributes at most two edges.
    """
    description = struct(
        *(lower(trimmed(or_empty(name))).alias(name) for name in ("title", *ATTRIBUTES))
    )
    descriptions = catalog.select("series_id", description.alias("description")).where(
        col("description.title") != ""
    )
    duplicates = (
        descriptions.groupBy("description")
        .agg(F.min("series_id").alias("least_id"), count("*").alias("size"))
        .where(col("size") > 1)
    )
    description_edges = skew_join(
        descriptions, duplicates, "description", ["series_id"], "inner"
    ).select("series_id", "least_id")
    has_reported_id = (col("reported_id") != "") | catalog.where(
        col("series_id") == ""
    ).exists()
    rename_edges = catalog.where(has_reported_id).select("series_id", "reported_id")
    components = connected_components(
        rename_edges.union(description_edges)
    ).withColumnRenamed("node", "series_id")

    # A component's ID may be a reported ID that is missing from the catalog, so derive the group ID from its members.
    members = catalog.join(components, "series_id", "left").select(
        "series_id", coalesce("component", "series_id").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min("series_id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(members, groups, "component", ["series_id"], "inner").drop(
        "component"
    )


def suggest_series_ids(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each unknown requested ID to every catalog ID that is one insert, delete, replace or adjacent swap away.

    Each catalog ID is indexed unchanged and under each single-character deletion. Unknown IDs probe the index with
    keys of the same format, so one equi-join finds exactly the matching pairs without pairwise comparison.
    """
    unknown_id = col("unknown_id")
    series_id = col("series_id")
    unmatched = (
        get_requested_series(requests)
        .join(catalog, "series_id", "left_anti")
        .select(series_id.alias("unknown_id"))
    )
    length = F.length(unknown_id)
    no_deletion = lit(0)

    def build_probes(
        edit: str, n_positions: Column, key_fn: Callable[[Column], Column]
    ) -> Column:
        return transform(
            sequence(lit(1), n_positions), lambda pos: struct(lit(edit), key_fn(pos))
        )

    probe_keys = concat(
        build_probes("insert", length + 1, lambda pos: _deletion_key(pos, unknown_id)),
        build_probes(
            "replace",
            length,
            lambda pos: _deletion_key(pos, _delete_char(unknown_id, pos)),
        ),
        build_probes(
            "delete",
            length,
            lambda pos: _deletion_key(no_deletion, _delete_char(unknown_id, pos)),
        ),
        build_probes(
            "swap",
            length,
            lambda pos: _deletion_key(
                no_deletion, _swap_adjacent_chars(unknown_id, pos)
            ),
        ),
    )
    deleted_pos = col("gap")
    index = (
        catalog.where(F.length(series_id) <= _MAX_SUGGESTION_LENGTH)
        .withColumn("gap", explode(sequence(no_deletion, F.length(series_id))))
        .withColumn(
            "pattern",
            _deletion_key(
                deleted_pos,
                when(deleted_pos == no_deletion, series_id).otherwise(
                    _delete_char(series_id, deleted_pos)
                ),
            ),
        )
    )
    probes = unmatched.select("unknown_id", inline(probe_keys).alias("edit", "pattern"))
    # Force a sort-merge join: Spark's size estimates ignore explode, so it might broadcast a side that is too large.
    pairs = (
        probes.join(index.hint("merge"), "pattern")
        .select("unknown_id", "series_id", "edit")
        .distinct()
    )
    return pairs.join(catalog, "series_id").select(
        "unknown_id", "series_id", "edit", "title"
    )


def _is_renamed() -> Column:
    return (col("reported_id") != "") & (col("reported_id") != col("series_id"))


def _deletion_key(pos: Column, remainder: Column) -> Column:
    """Build the join key shared by all strings that equal ``remainder`` once the character at ``pos`` is deleted."""
    return concat(pos.cast("string"), lit(":"), remainder)


def _delete_char(text: Column, pos: Column) -> Column:
    return overlay(text, lit(""), pos, lit(1))


def _swap_adjacent_chars(text: Column, pos: Column) -> Column:
    return overlay(text, reverse(substring(text, pos, 2)), pos)
