"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. A single scan computes each text's shingle set fingerprint and min-max hash bands. Equal sets form one class.
2. Classes that share a band form candidate groups. Their full shingle sets are compared in blocks of bounded size,
   and each block emits one link per row instead of all pairs.
3. A group too large for one block is hash-partitioned into blocks twice, which connects a large near-duplicate cluster
   in linear time. If it still has multiple components, members that share too few shingles with other components are
   pruned, which eliminates texts that only share a passage.
4. The remaining members have their group's common shingles removed, and are split by a second level of bands.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from seriesmill.llm.arrays import to_list_array, mix64, lengths_to_offsets, sum_segments
from seriesmill.llm.blocking import (
    candidate_groups,
    checkpoint_and_count,
    join_aggregates,
    join_large_group_aggregates,
    map_blocks,
    size,
)
from seriesmill.llm.minhash import band_keys
from seriesmill.llm.overlap import shared_with_other_components
from seriesmill.llm.residuals import (
    links_in_random_blocks,
    remaining_links,
    with_residuals,
)
from seriesmill.llm.shingle_sets import (
    LINK_SCHEMA,
    SimilarityConfig,
    link_blocks,
    build_shingle_arrays,
    shingle_sets,
)
from seriesmill.llm.tasks import get_unique_column_name, with_arrow_columns
from seriesmill.operators.components import connected_components
from seriesmill.skew.joins import (
    MAX_BROADCAST_BYTES,
    estimate_broadcast_bytes,
    skew_join,
    narrowed,
)
from seriesmill.storage.scratch import checkpoint_and_compact, compact_with_metrics

_FINGERPRINT = ["high", "low"]


def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every document.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and represented by their distinct shingles. A text
    shorter than one shingle counts as a single shingle. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and that document is marked ``kept``.

    Null or blank texts have an empty shingle set and never match. Rows with the same ``doc_id`` count as one document,
    using the text with the most shingles and breaking ties by the largest hash. Rows with a null ``doc_id`` are
    excluded, other columns are ignored, and empty input produces empty output.
    """
    return _compute_dedup_results(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all its columns, for each document that :func:`near_duplicates` keeps.

    Rows with a null ``doc_id`` are never compared and are always kept. The remaining rows aren't shuffled if the
    measured size of the drop list is small enough to broadcast.
    """
    duplicates = _compute_dedup_results(documents, similarity).where(
        ~col("kept") | (col("copies") > 1)
    )
    duplicates, metrics = compact_with_metrics(
        duplicates,
        repeated=count_if("kept"),
        bytes=estimate_broadcast_bytes(["doc_id"]),
    )
    duplicates = duplicates.hint(
        "broadcast" if metrics["bytes"] <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )
    same_id = documents["doc_id"].cast("long") == duplicates["doc_id"]
    unique_rows = documents.join(duplicates, same_id, "left_anti")
    if not metrics["repeated"]:
        return unique_rows
    is_representative = (
        same_id
        & duplicates["kept"]
        & (xxhash64(documents["text"]) == duplicates["text_hash"])
    )
    row_number_col = get_unique_column_name(documents, "number")
    row_hash = xxhash64(to_json(struct("*")))
    ranked = documents.join(duplicates, is_representative, "left_semi").withColumn(
        row_number_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(row_hash)),
    )
    return unique_rows.union(
        ranked.where(col(row_number_col) == 1).drop(row_number_col)
    )


def _compute_dedup_results(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = documents.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("text_hash"),
        col("text").cast("string"),
    )
    sketch_schema = "n_shingles long, high long, low long, bands array<long>"
    sketch = struct("n_shingles", "text_hash", *_FINGERPRINT, "bands")
    sketches = checkpoint_and_compact(
        with_arrow_columns(
            texts, partial(_sketch, similarity=similarity), sketch_schema, col("text")
        )
        .groupBy("id")
        .agg(F.max(sketch).alias("sketch"), count("*").alias("copies"))
        .select("id", "copies", "sketch.*")
    )
    representatives, metrics = compact_with_metrics(
        sketches.where(col("n_shingles") > 0)
        .groupBy(*_FINGERPRINT)
        .agg(
            F.min(struct("id", "text_hash", "n_shingles", "bands")).alias("first"),
            size(),
        )
        .select(*_FINGERPRINT, "first.*", "size"),
        largest=F.max("size"),
    )
    components = _find_components(texts, representatives, similarity)
    labels = _with_component(
        representatives.select(*_FINGERPRINT, "id"), components
    ).drop("id")
    component_id = coalesce("component", "id")
    return skew_join(
        sketches.drop("bands"),
        labels,
        _FINGERPRINT,
        ["id"],
        row_count=metrics["largest"] or 0,
    ).select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
        "text_hash",
        "copies",
    )


def _find_components(
    texts: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for each class representative that is connected to one with a smaller ID."""
    bucket_entries = representatives.select(
        "id", explode("bands").alias("bucket"), lit(True).alias("is_home")
    )
    groups = (
        candidate_groups(bucket_entries)
        .groupBy("id")
        .agg(collect_set("group").alias("group"))
    )
    join_keys = ["id", "text_hash"]
    members = checkpoint_and_compact(
        groups.join(representatives.select(*join_keys, "n_shingles"), "id")
    )
    texts = narrowed(texts, members.select("id"))
    members = members.withColumn("group", explode("group"))
    n_blocks = ceil(F.sum(similarity.load(col("n_shingles"))))
    group_sizes = members.groupBy("group").agg(n_blocks.alias("blocks"), size())
    memberships = (
        join_aggregates(members, group_sizes, "group")
        .groupBy(*join_keys)
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            collect_list(struct("group", "blocks")).alias("places"),
        )
    )
    candidates, metrics = compact_with_metrics(
        texts.join(memberships.hint("shuffle_hash"), join_keys).dropDuplicates(
            join_keys
        ),
        crowded=count_if(array_max("places.blocks") > 1),
    )
    member_texts = candidates.select("id", "n_shingles", "text", inline("places"))
    components = connected_components(
        _find_links_within_blocks(member_texts, similarity)
    )
    if not metrics["crowded"]:
        return components

    large_group_members = member_texts.where(col("blocks") > 1).select(
        "group", "id", "n_shingles"
    )
    unresolved, metrics = compact_with_metrics(
        _select_unresolved_members(
            _select_multi_component_groups(large_group_members, components),
            candidates,
            similarity,
        ),
        unsettled=count_if(~col("settled")),
    )
    if not metrics["unsettled"]:
        return components
    residuals = with_residuals(unresolved, similarity)
    for find_links, members in (
        (links_in_random_blocks, residuals),
        (remaining_links, residuals.where("blocks > 1")),
    ):
        if not members.isEmpty():
            links, n_links = checkpoint_and_count(
                find_links(
                    _select_multi_component_groups(members, components), similarity
                )
            )
            components = (
                connected_components(links.union(components)) if n_links else components
            )
    return components


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def _select_multi_component_groups(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of multi-component groups, with their ``component`` and the group's ``smallest`` set size.

    Members of their group's largest component are marked ``settled``.
    """
    members = checkpoint_and_compact(_with_component(members, components))
    multi_component_groups = (
        members.groupBy("group", "component")
        .agg(size(), F.min("n_shingles").alias("smallest"))
        .groupBy("group")
        .agg(
            F.max(struct("size", "component")).alias("main"),
            F.min("smallest").alias("smallest"),
            F.sum("size").alias("size"),
        )
        .where(col("main.size") < col("size"))
    )
    in_largest_component = col("component") == col("main.component")
    return (
        join_large_group_aggregates(members, multi_component_groups, "group")
        .withColumn("settled", in_largest_component)
        .drop("main")
    )


def _select_unresolved_members(
    crowded: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-block groups that could still link to another component, with their texts.

    Pruning uses an upper bound on similarity: the best possible match contains every shingle that the member shares
    with other components, and is as small as possible.
    """
    memberships = collect_list(struct("group", "smallest", "settled"))
    members = crowded.groupBy("id").agg(
        first("component").alias("component"), memberships.alias("places")
    )
    texts = candidates.select("id", "n_shingles", "text").join(
        members.hint("shuffle_hash"), "id"
    )
    texts, metrics = compact_with_metrics(texts, shingles=F.sum("n_shingles"))
    shingle_fn = partial(shingle_sets, similarity=similarity)
    overlap_bounds = shared_with_other_components(
        texts, shingle_fn, metrics["shingles"] or 0
    )
    max_overlap = col("shared")
    return (
        texts.join(overlap_bounds.hint("shuffle_hash"), "id")
        .select("*", inline("places"))
        .where(
            similarity.reached_by(
                max_overlap, col("n_shingles"), greatest(max_overlap, "smallest")
            )
        )
        .select("group", "id", "n_shingles", "settled", "text")
    )


def _find_links_within_blocks(
    member_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_links(batch: pa.RecordBatch, blocks: np.ndarray) -> pa.RecordBatch:
        return link_blocks(
            batch, blocks, build_shingle_arrays(batch["text"], similarity), similarity
        )

    # The two salted assignments leave a large group's blocks half full, which reduces comparisons and task skew.
    block_ids = array(
        *(
            pmod(xxhash64("id", "group", lit(salt)), 4 * col("blocks") - 3)
            for salt in range(2)
        )
    )
    block_rows = member_texts.withColumn(
        "block", explode(array_distinct(block_ids))
    ).drop("blocks")
    block_rows = block_rows.withColumns(
        {"component": col("id"), "on_left": lit(True), "on_right": lit(True)}
    )
    return map_blocks(block_rows, ["group", "block"], find_links, LINK_SCHEMA)


def _sketch(texts: pa.Array, similarity: SimilarityConfig) -> tuple:
    shingles, offsets = shingle_sets(texts, similarity)
    set_sizes = np.diff(offsets)
    unsigned_hashes = shingles.view(np.uint64)
    keys = band_keys(
        unsigned_hashes, np.unique(offsets), similarity.bands, similarity.band_rows
    )
    bands = to_list_array(
        keys.ravel(), lengths_to_offsets((set_sizes > 0) * similarity.bands)
    )
    return (
        set_sizes,
        sum_segments(shingles, offsets),
        sum_segments(mix64(unsigned_hashes).view(np.int64), offsets),
        bands,
    )
