"""Reconcile the values in series documents against the stored history.

A document saved before its series was rebased differs from the stored values by a constant factor, which is not an
error. A robust estimate of that factor is applied first, and only the remaining differences count as mismatches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from seriesmill.functions.binding import let, with_computed
from seriesmill.functions.dates import real_date
from seriesmill.functions.numbers import is_finite
from seriesmill.skew.joins import skew_join

UNVERIFIABLE = "unverifiable"
DISAGREES = "disagrees"
AGREES = "agrees"
REBASED = "rebased"

RECONCILIATION_COLUMNS = (
    "status",
    "paired_count",
    "unpaired_count",
    "factor",
    "disagreeing_count",
    "first_disagreeing_pos",
)


def reconcile_documents(
    documents: DataFrame, points: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return ``series_id``, the ``RECONCILIATION_COLUMNS`` and ``disagreements`` (in array order) per ``document_id``.

    Observations with a finite value are joined to stored points on series and date. ``factor`` is the lower median of
    ``stored / stated`` over pairs where neither is 0, defaulting to 1. A pair is a mismatch if the scaled stated value
    differs from the stored value by more than ``tolerance``, relative to the stored value. A document's status is
    ``unverifiable`` if it has no pairs, ``disagrees`` if it has any mismatch, ``agrees`` if its factor is exactly 1,
    and ``rebased`` otherwise.
    """
    observations = (
        documents.select(
            "document_id",
            "series_id",
            posexplode("observations").alias("index", "entry"),
        )
        .where(is_finite(col("entry.value")))
        .select(
            *("document_id", "series_id"),
            (col("index") + 1).alias("pos"),
            real_date(col("entry.date")).alias("obs_date"),
            col("entry.value").alias("stated"),
        )
        .dropna()
    )
    # collect_list is bounded by the document's observations array, which already fit in a single row.
    pair = struct("pos", "obs_date", "stated", col("value").alias("stored"))
    paired = skew_join(
        observations, points, ["series_id", "obs_date"], ["document_id", "pos"], "inner"
    )
    paired = paired.groupBy("document_id").agg(
        sort_array(collect_list(pair)).alias("pairs")
    )

    def is_mismatch(pair: Column) -> Column:
        return F.abs(
            col("factor") * pair["stated"] - pair["stored"]
        ) > tolerance * F.abs(pair["stored"])

    compared = with_computed(
        paired, "factor", _median_scale_factor(col("pairs"))
    ).select(
        "document_id",
        size("pairs").alias("paired_count"),
        "factor",
        F.filter("pairs", is_mismatch).alias("found"),
    )
    finite_count = size(
        F.filter(coalesce("observations.value", array()), is_finite)
    ).alias("used")
    paired_count = col("paired_count")
    mismatches = coalesce("found", array())
    status = when(paired_count == 0, UNVERIFIABLE).when(size(mismatches) > 0, DISAGREES)
    return (
        documents.select("document_id", "series_id", finite_count)
        .join(compared, "document_id", "left")
        .fillna({"paired_count": 0, "factor": 1.0})
        .select(
            *("document_id", "series_id"),
            status.when(col("factor") == 1, AGREES).otherwise(REBASED).alias("status"),
            paired_count,
            (col("used") - paired_count).alias("unpaired_count"),
            "factor",
            size(mismatches).alias("disagreeing_count"),
            get(mismatches, 0)["pos"].alias("first_disagreeing_pos"),
            mismatches.alias("disagreements"),
        )
    )


def _median_scale_factor(pairs: Column) -> Column:
    nonzero_pairs = F.filter(
        pairs, lambda pair: (pair["stated"] != 0) & (pair["stored"] != 0)
    )
    ratios = sort_array(
        transform(nonzero_pairs, lambda pair: pair["stored"] / pair["stated"])
    )
    return coalesce(
        let(ratios, lambda values: get(values, shiftright(size(values) - 1, 1))),
        lit(1.0),
    )
