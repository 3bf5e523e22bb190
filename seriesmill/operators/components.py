"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). In practice it converges in
a logarithmic number of iterations, even for long chains, and the edge count never exceeds that of the input.
Neighbours are reduced by aggregation and a salted join, so a high-degree node's edges never all land in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from seriesmill.skew.hot_keys import estimate_salt_buckets
from seriesmill.skew.joins import salted_join
from seriesmill.storage.scratch import checkpoint_and_compact


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list. A component's minimum node is its ID and has no row."""
    src_col, dst_col = pairs.columns
    edges = pairs.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    while True:
        edges = checkpoint_and_compact(edges.distinct())
        endpoints = edges.select(
            posexplode(array("parent", "node")).alias("is_child", "end")
        )
        degrees = endpoints.groupBy("end").agg(
            F.max("is_child").alias("is_child"), count("*").alias("degree")
        )
        max_degree, max_child_degree = degrees.agg(
            F.max("degree"), F.max(col("degree") * col("is_child"))
        ).first()
        # Converged once no child node has a second edge: each component is then a star around its minimum node.
        if (max_child_degree or 0) <= 1:
            return edges.withColumnRenamed("parent", "component")
        salt_buckets = estimate_salt_buckets(endpoints, ["end"], row_count=max_degree)
        edges = _small_star(_large_star(edges, salt_buckets), salt_buckets)


def _large_star(edges: DataFrame, salt_buckets: Column | None) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    return _with_min_parent(edges, "parent", salt_buckets).select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, salt_buckets: Column | None) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return _with_min_parent(edges, "node", salt_buckets).select(
        child.alias("node"), col("least").alias("parent")
    )


def _with_min_parent(
    edges: DataFrame, endpoint_col: str, salt_buckets: Column | None
) -> DataFrame:
    """Add ``least``, the minimum parent of the node in each edge's ``endpoint_col``."""
    min_parents = edges.groupBy(col("node").alias("end")).agg(
        F.min("parent").alias("least")
    )
    return salted_join(
        edges.withColumn("end", col(endpoint_col)),
        min_parents,
        ["end"],
        ["node", "parent"],
        salt_buckets,
        "left",
    )
