"""Predict a series' units from its title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    upper,
)

from seriesmill.functions.binding import let
from seriesmill.functions.text import non_empty
from seriesmill.learning.holdout import is_training, with_label
from seriesmill.skew.joins import skew_join

# Pseudocount of occurrences with other labels, added to each phrase's total to down-weight rare phrases.
_SMOOTHING_COUNT = 3


def predict_missing_units(catalog: DataFrame) -> DataFrame:
    """Predict every series' units with a decision list (Yarowsky, 1994) over title unigrams and bigrams.

    Each phrase maps to its most frequent label, and a title gets the label of its most reliable phrase.
    The model is a table with one row per phrase, so neither the vocabulary nor the set of free-text labels
    has to fit on one machine.
    """
    labelled_series = with_label(catalog, non_empty(col("units")))
    title_phrases = labelled_series.select(
        "series_id", "label", "held_out", explode(_phrases()).alias("phrase")
    )
    rules = (
        title_phrases.where(is_training())
        .groupBy("phrase", "label")
        .agg(count("*").alias("titles"))
        .groupBy("phrase")
        .agg(
            (F.max("titles") / (F.sum("titles") + _SMOOTHING_COUNT)).alias(
                "reliability"
            ),
            F.max(struct("titles", "label"))["label"].alias("vote"),
        )
    )
    # Hint a sort-merge join to prevent a broadcast: there are far more rules than Spark estimates from the catalog.
    return (
        skew_join(title_phrases, rules.hint("merge"), "phrase", ["series_id"])
        .groupBy("series_id", "label", "held_out")
        .agg(F.max(struct("reliability", "vote"))["vote"].alias("predicted"))
    )


def _phrases() -> Column:
    """Return a title's distinct unigrams and bigrams, plus an empty phrase as a fallback to the most frequent label."""

    def build_ngrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, index: concat_ws(" ", word, get(words, index + 1))
        )
        return array_distinct(concat(lit([""]), words, bigrams))

    # Case-fold via upper case so that letters such as the German sharp s match their upper-case forms.
    return let(
        regexp_extract_all(upper(lower("title")), lit(r"[\p{L}\p{N}]+"), 0),
        build_ngrams,
    )
