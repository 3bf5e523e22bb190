"""Classify series as seasonally adjusted or unadjusted based on their values."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log,
    month,
    percent_rank,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from seriesmill.learning.holdout import is_training, with_label
from seriesmill.operators.observations import series_date_window
from seriesmill.storage.scratch import checkpoint_with_metrics

ADJUSTED = "Adjusted"
UNADJUSTED = "Unadjusted"

SEASONAL_FREQUENCIES = ("Monthly", "Quarterly")
MIN_POINTS = 36


def predict_seasonal_adjustment(catalog: DataFrame, points: DataFrame) -> DataFrame:
    """Predict the ``probability`` of seasonal adjustment for monthly and quarterly series with at least ``MIN_POINTS``.

    Uses logistic regression on how much of the variance in ranked first differences the calendar month explains.
    """
    reported_adjustment = col("seasonal_adjustment")
    label = col("label")
    seasonal_series = catalog.where(col("frequency").isin(*SEASONAL_FREQUENCIES))
    labelled_series = with_label(
        seasonal_series,
        when(reported_adjustment.isin(ADJUSTED, UNADJUSTED), reported_adjustment),
    ).select("series_id", "label", "held_out")
    examples, class_counts = checkpoint_with_metrics(
        _compute_seasonal_strength(
            points.join(labelled_series, "series_id"), labelled_series.columns
        ),
        adjusted=count_if(is_training() & (label == ADJUSTED)),
        unadjusted=count_if(is_training() & (label == UNADJUSTED)),
    )
    probability = (
        _fit(examples.where(is_training())) if all(class_counts.values()) else lit(0.5)
    )
    return examples.select(
        *labelled_series.columns, probability.alias("probability")
    ).withColumn(
        "predicted", when(col("probability") >= 0.5, ADJUSTED).otherwise(UNADJUSTED)
    )


def _compute_seasonal_strength(
    points: DataFrame, series_columns: list[str]
) -> DataFrame:
    """Compute ANOVA features of first differences by calendar month, using ranks for robustness to outliers."""
    monthly_stats = (
        points.withColumn(
            "step", col("value") - lag("value").over(series_date_window())
        )
        .where(col("step").isNotNull())
        .withColumn(
            "rank", percent_rank().over(Window.partitionBy("series_id").orderBy("step"))
        )
        .groupBy(*series_columns, month("obs_date"))
        .agg(
            count("*").alias("steps"),
            avg("rank").alias("mean"),
            var_pop("rank").alias("variance"),
        )
    )
    group_size, mean = col("steps"), col("mean")
    num_steps = F.sum(group_size)
    num_seasons = count("*")
    ss_within = F.sum(group_size * col("variance"))
    ss_between = (
        F.sum(group_size * mean * mean) - F.sum(group_size * mean) ** 2 / num_steps
    )
    explained_ratio = zeroifnull(try_divide(ss_between, ss_between + ss_within))
    chance_ratio = zeroifnull(try_divide(num_seasons - 1, num_steps - 1))
    features = array(
        explained_ratio - chance_ratio,
        log((explained_ratio + 0.01) / (chance_ratio + 0.01)),
    )
    return (
        monthly_stats.groupBy(*series_columns)
        .agg(features.alias("features"), (num_steps + 1).alias("points"))
        .where(col("points") >= MIN_POINTS)
    )


def _fit(training_data: DataFrame) -> Column:
    examples = training_data.select(
        array_to_vector("features").alias("features"),
        (col("label") == ADJUSTED).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    # Round away floating-point noise from the order of partial sums so that reruns give identical results.
    intercept, *weights = (
        round(float(weight), 5) for weight in (model.intercept, *model.coefficients)
    )
    margin = sum(
        (weight * col("features")[index] for index, weight in enumerate(weights)),
        lit(intercept),
    )
    return 1 / (1 + exp(-margin))
