"""Series documents: one row per series with its metadata and an ordered list of observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from seriesmill.functions.binding import let
from seriesmill.functions.numbers import finite
from seriesmill.functions.text import or_empty
from seriesmill.limits import SUMMARY_ROWS
from seriesmill.schemas import (
    ATTRIBUTES,
    CATALOG_FIELDS,
    INFO_FIELDS,
    OBSERVATION_LIST_TYPE,
)
from seriesmill.skew.ordering import OrderedGroups, lag


def observations_or_empty() -> Column:
    """A document's observations, with a null list as an empty one."""
    return coalesce("observations", array().cast(OBSERVATION_LIST_TYPE))


def first_observations(count: int) -> Column:
    """Return a document's first ``count`` observations. Source order is significant, so they are not sorted."""
    return F.slice(observations_or_empty(), 1, count)


def nest_observations(ranked: DataFrame) -> DataFrame:
    """Gather each series' limited rows into ``observations`` in ``pos`` order, and count them."""
    indexed_entry = struct("pos", struct("date", "value").alias("entry"))
    return ranked.groupBy("series_id").agg(
        sort_array(collect_list(indexed_entry))["entry"].alias("observations"),
        F.count("*").alias("observation_count"),
    )


def attach_metadata(catalog: DataFrame, nested: DataFrame) -> DataFrame:
    """One document per catalog series; a series without observations gets an empty list."""
    return catalog.join(nested, "series_id", "left").select(
        "series_id",
        struct(col("reported_id").alias("id"), "title", *ATTRIBUTES).alias(
            "series_info"
        ),
        observations_or_empty().alias("observations"),
        zeroifnull("observation_count").alias("observation_count"),
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Explode observations into rows with metadata and a 1-based ``pos``; an empty document gets a ``pos`` 0 row."""
    info_cols = (
        col("series_info")[field].alias(name)
        for field, name in zip(INFO_FIELDS, CATALOG_FIELDS)
    )
    return (
        documents.select(
            "*", *info_cols, posexplode_outer("observations").alias("pos", "entry")
        )
        .select("*", "entry.date", "entry.value")
        .withColumn("pos", zeroifnull(col("pos") + 1))
        .drop("series_info", "observations", "entry")
    )


def with_finite_values(documents: DataFrame) -> DataFrame:
    """Replace infinities and NaN with nulls, since JSON can't represent them."""
    cleaned = transform(
        "observations", lambda entry: entry.withField("value", finite(entry["value"]))
    )
    return documents.withColumn("observations", cleaned)


def summary_window(documents: DataFrame, max_rows: int = SUMMARY_ROWS) -> DataFrame:
    """Cut ``observations`` to the entries that a summary covers, and count them as ``shown``."""
    return documents.withColumn(
        "observations", first_observations(max_rows)
    ).withColumn("shown", size("observations"))


def document_changes(documents: DataFrame) -> DataFrame:
    """Compare each document with the previous one saved for its series, to detect whether it needs a new summary.

    Only the IDs are sorted. The observation arrays are then joined on ``document_id``, which has no hot keys.
    """
    versions = documents.select("series_id", "saved_at", "document_id")
    ordered_versions = OrderedGroups.of(
        versions, ["series_id"], ["saved_at", "document_id"]
    )
    with_previous_id = ordered_versions.scan(previous_id=lag(col("document_id"))).rows()
    content = documents.select("document_id", _comparable_content().alias("new"))
    new, old = col("new"), col("old")

    # Join each series' first document on its own ID: a null join key would send all of them to one task.
    has_previous = col("previous_id").isNotNull()
    paired = (
        with_previous_id.join(content, "document_id")
        .withColumn("partner_id", coalesce("previous_id", "document_id"))
        .join(content.toDF("partner_id", "old"), "partner_id")
    )
    added_count = size(array_except(new["dated"]["date"], old["dated"]["date"]))
    differences = {
        "info_changed": new["info"] != old["info"],
        "window_changed": new["window"] != old["window"],
        "added": added_count,
        "revised": size(array_except(new["dated"]["reading"], old["dated"]["reading"]))
        - added_count,
    }
    changes = paired.select(
        "document_id",
        "series_id",
        "previous_id",
        *(
            when(has_previous, difference).alias(name)
            for name, difference in differences.items()
        ),
    )
    return changes.withColumn(
        "needs_summary", ~has_previous | col("info_changed") | col("window_changed")
    )


def _comparable_content() -> Column:
    """Build a struct of a document's metadata, its summary window, and the first entry for each date.

    Entries are serialized because ``array_except`` uses hashing for strings but compares structs pairwise.
    """
    info = struct(*(col("series_info")[name].alias(name) for name in INFO_FIELDS))
    summary_window = transform(
        first_observations(SUMMARY_ROWS),
        lambda entry: struct(entry["date"], finite(entry["value"])),
    )

    def to_sortable_entry(entry: Column, index: Column) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = or_empty((finite(entry["value"]) + 0.0).cast("string"))
        serialized = concat(value, lit("@"), entry["date"])
        return struct(entry["date"].alias("date"), index, serialized.alias("reading"))

    def deduplicate_by_date(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["date"].eqNullSafe(
                get(sorted_entries, index - 1)["date"]
            ),
        )

    deduplicated = let(
        sort_array(transform(observations_or_empty(), to_sortable_entry)),
        deduplicate_by_date,
    )
    return struct(
        info.alias("info"), summary_window.alias("window"), deduplicated.alias("dated")
    )
