"""Cluster series by the shape of their latest values."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from seriesmill.functions.vectors import distance, standardized
from seriesmill.limits import PREVIEW_ROWS
from seriesmill.operators.observations import get_latest_points
from seriesmill.storage.scratch import checkpoint_with_metrics

_SEEDS = (1, 2)
_MIN_PARTITIONS = 8
_SHAPES_PER_PARTITION = 100_000


def cluster_series_shapes(
    points: DataFrame, num_clusters: int = 8, length: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each series' k-means ``cluster`` and its ``distance`` from the cluster centroid.

    A shape is the last ``length`` values, standardised to remove level and scale. Series that are shorter, or
    constant over that window, are excluded. The lower-cost model of two seeded runs is used.
    """
    values = sort_array(collect_list(struct("obs_date", "value")))["value"]
    shapes, metrics = checkpoint_with_metrics(
        get_latest_points(points, length)
        .groupBy("series_id")
        .agg(values.alias("values"))
        .where((size("values") == length) & (array_max("values") > array_min("values")))
        .select("series_id", standardized(col("values")).alias("shape")),
        series=count("*"),
        different=approx_count_distinct(xxhash64("shape")),
    )
    # K-means initialisation samples each partition, so partitioning and row order must depend only on the data.
    examples = (
        shapes.repartition(
            _MIN_PARTITIONS + metrics["series"] // _SHAPES_PER_PARTITION, "series_id"
        )
        .sortWithinPartitions("series_id")
        .withColumn("features", array_to_vector("shape"))
    )
    num_clusters = min(num_clusters, metrics["different"])
    if num_clusters > 1:
        assignments = _fit_best_model(examples, num_clusters).transform(examples)
    else:
        assignments = examples.withColumn("cluster", lit(0))
    mean_shape = array(*(avg(col("shape")[index]) for index in range(length)))
    centroids = assignments.groupBy("cluster").agg(mean_shape.alias("mean_shape"))
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(broadcast(centroids), "cluster").select(
        "series_id",
        "cluster",
        distance(col("shape"), col("mean_shape")).alias("distance"),
    )


def _fit_best_model(examples: DataFrame, num_clusters: int) -> KMeansModel:
    @inheritable_thread_target(examples.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # The fit fails unless initialisation finds k distinct centres, and each step finds at least one.
        return KMeans(
            k=num_clusters, initSteps=num_clusters, seed=seed, predictionCol="cluster"
        ).fit(examples)

    with ThreadPoolExecutor(len(_SEEDS)) as pool:
        models = list(pool.map(fit, _SEEDS))
    # Treat costs within floating-point tolerance as ties so that model selection is deterministic.
    min_cost = min(model.summary.trainingCost for model in models)
    return next(
        model
        for model in models
        if model.summary.trainingCost <= min_cost * (1 + 1e-9) + 1e-9
    )
