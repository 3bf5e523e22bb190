"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification", 2009).

Each category has a linear model over a text's words and word stems, and over the predicted probabilities of the
preceding categories. Training uses out-of-fold probabilities, so each classifier learns how reliable the earlier ones
are on unseen text. If the labels only mark a text as toxic, the preceding categories are subcategories (``kinds``)
found by clustering the toxic texts on their discriminative words.

Counts are normalized by text length (Singhal et al., "Pivoted Document Length Normalization", 1996), so that a long
clean text doesn't accumulate a high score by chance. Features with a higher log-count ratio are regularized less (Wang
and Manning, "Baselines and Bigrams", 2012).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from seriesmill.llm.arrays import (
    to_list_array,
    count_segment_values,
    deduplicate_segments,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from seriesmill.llm.kinds import cluster_rows
from seriesmill.llm.logistic import fit_logistic, sigmoid
from seriesmill.llm.tasks import share, with_arrow_columns
from seriesmill.llm.words import SPLIT_ON_PUNCTUATION, Words
from seriesmill.storage.scratch import checkpoint_with_metrics, compact_with_metrics

_STEM_BYTES = (4, 6, 8)
# Candidate selection sees all rows, so its threshold is relaxed. Each model makes the final selection on its own rows.
_SHORTLIST_THRESHOLD_FACTOR = 0.5
# A feature with this log ratio between the two classes gets the configured penalties unscaled.
_STRONG_FEATURE_LOG_RATIO = 4.0
# A probability summarizes several words and their stems, so its weight may be this much larger for the same penalty.
_CHAINED_PROBABILITY_SCALE = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and regularization settings for :func:`train_chain`.

    The chain is fitted on at most ``max_rows`` distinct labelled texts totalling at most ``max_bytes``, sampled by ID
    hash. Spark selects all candidate features associated with a category, with no cap, and only those are collected.
    A model uses a feature if its G-statistic on that model's rows reaches ``min_statistic``; the default is a p-value
    of 1 in 10,000. It must also be more frequent in the positive class, so that benign words can't offset toxic ones.
    """

    max_rows: int = 20_000
    max_bytes: int = 128 << 20
    min_statistic: float = 15.0
    folds: int = 3
    l1: float = 0.1
    l2: float = 0.05


class SparseFeatures(NamedTuple):
    """A batch of texts in CSR format: distinct vocabulary indices per text, row offsets, and a value per index."""

    features: np.ndarray
    offsets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LengthStats:
    """The mean and maximum word counts of the training texts."""

    mean: float
    longest: int

    def normalized(self, counts: SparseFeatures, n_words: np.ndarray) -> SparseFeatures:
        """Scale counts to the mean text length, floored at the value of one occurrence in the longest training text."""
        values = np.repeat(self._worth(n_words), np.diff(counts.offsets))
        values *= counts.values
        return counts._replace(
            values=np.maximum(values, self._worth(self.longest), out=values)
        )

    def _worth(self, n_words: np.ndarray | int) -> np.ndarray:
        return np.float32(2 * self.mean / (self.mean + n_words))


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's logistic model, with weights for the vocabulary and the preceding categories' probabilities."""

    weights: np.ndarray
    earlier: np.ndarray
    intercept: float

    def predict(self, matrix: SparseFeatures, previous_probs: np.ndarray) -> np.ndarray:
        feature_scores = sum_segments(
            self.weights[matrix.features] * matrix.values, matrix.offsets
        )
        return sigmoid(feature_scores + previous_probs @ self.earlier + self.intercept)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: the feature hashes, the length statistics, and the classifiers in prediction order."""

    vocabulary: pa.Array
    lengths: LengthStats
    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text."""
        matrix = self.lengths.normalized(*_count_features(texts, self.vocabulary))
        probs = np.zeros((len(texts), len(self.links)))
        for index, classifier in enumerate(self.links.values()):
            probs[:, index] = classifier.predict(matrix, probs[:, :index])
        return probs


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    kinds: int = 0,
) -> ClassifierChain:
    """Fit a classifier for each of ``categories``, in order. These are 0/1 columns of ``labels``, joined on ``doc_id``.

    If ``kinds`` is set, each category's texts are clustered into that many subcategories, largest first. These are
    named ``NAME_1``, ``NAME_2`` and so on, and directly precede the category in the chain.

    A null label excludes the row from that category only. Rows with a null ``doc_id`` or text are ignored, duplicate
    labelled texts count once, and repeated labels resolve to their maximum. A category with a single class predicts
    its smoothed positive rate, and one without labels predicts 0.
    """
    label_cols = [f"label_{index}" for index in range(len(categories))]
    sample, class_counts = _sample_training_rows(
        documents, labels, dict(zip(label_cols, categories)), config
    )
    vocabulary = _select_candidate_features(sample, label_cols, class_counts, config)
    table = _collect_sample_features(sample, label_cols, vocabulary)
    features, offsets = flatten_lists(table["features"].combine_chunks())
    counts = table["counts"].combine_chunks().flatten().to_numpy()
    n_words = table["n_words"].to_numpy()
    length_stats = LengthStats(
        max(1, n_words.sum()) / max(1, len(n_words)), n_words.max(initial=0)
    )
    design = _DesignMatrix(
        length_stats.normalized(
            SparseFeatures(features.to_numpy(), offsets, counts), n_words
        ),
        len(vocabulary),
        config,
    )
    fold_ids = table["text_hash"].to_numpy() % config.folds
    targets = {}
    for name, category in zip(label_cols, categories):
        target = table[name].cast(pa.float64()).to_numpy()
        targets |= {
            f"{category}_{number}": cluster_target
            for number, cluster_target in enumerate(design.kinds(target, kinds), 1)
        }
        targets[category] = target
    classifiers = {}
    out_of_fold = np.zeros((len(table), len(targets)))
    for index, (category, target) in enumerate(targets.items()):
        previous_probs = out_of_fold[:, :index]
        classifiers[category] = design.fit(target, previous_probs)
        for fold in range(config.folds if index + 1 < len(targets) else 0):
            held_out = fold_ids == fold
            classifier = design.fit(np.where(held_out, np.nan, target), previous_probs)
            out_of_fold[held_out, index] = classifier.predict(
                design.bags, previous_probs
            )[held_out]
    return ClassifierChain(vocabulary, length_stats, classifiers)


def score_toxicity(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``p_CATEGORY`` probability column for each category in the chain.

    A null or empty text has no features and gets the baseline probabilities. Texts are scored row by row, without
    truncation or a shuffle, so duplicate rows and empty tables need no special handling. Existing columns with the same
    names are replaced.
    """
    shared_chain = share(documents.sparkSession, chain)
    schema = ", ".join(f"`p_{category}` double" for category in chain.links)
    return with_arrow_columns(
        documents,
        lambda texts: shared_chain.value.predict(texts).T,
        schema,
        col("text").cast("string"),
    )


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows whose probability for any of ``categories`` exceeds ``threshold``, leaving all columns unchanged.

    Rows exactly at the threshold are kept.
    """
    scored = score_toxicity(documents.select("text", struct("*").alias("row")), chain)
    return scored.where(
        array_max(array(*(f"p_{name}" for name in categories))) <= threshold
    ).select("row.*")


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and each stem it is long enough for. Return the hashes, with duplicates, and per-text offsets."""
    hashes = np.column_stack(
        [words.hashes(), *(mix64(words.leading_bytes(count)) for count in _STEM_BYTES)]
    )
    valid_indices = np.flatnonzero(
        (words.ends - words.starts)[:, None] >= (0, *_STEM_BYTES)
    )
    return hashes.ravel()[valid_indices].view(np.int64), np.searchsorted(
        valid_indices, words.offsets * hashes.shape[1]
    )


def _extract_distinct_features(texts: pa.Array) -> list[pa.Array]:
    return [
        to_list_array(
            *deduplicate_segments(
                *_hash_features(Words.of(texts, SPLIT_ON_PUNCTUATION))
            )
        )
    ]


def _count_features(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[SparseFeatures, np.ndarray]:
    """Return each text's in-vocabulary feature counts and its word count."""
    words = Words.of(texts, SPLIT_ON_PUNCTUATION)
    features, offsets = _hash_features(words)
    vocab_indices = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
    matched = np.flatnonzero(vocab_indices >= 0)
    return SparseFeatures(
        *count_segment_values(vocab_indices[matched], np.searchsorted(matched, offsets))
    ), np.diff(words.offsets)


def _sample_training_rows(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: dict[str, str],
    config: TrainingConfig,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the sampled rows as ``(text_hash, text, labels...)``, and the row count of each class.

    Rows are deduplicated by text and labels before sampling, so they count once towards the limits and all statistics.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(
            *(
                F.max(col(category).cast("boolean")).alias(name)
                for name, category in label_cols.items()
            )
        )
        .dropna(how="all", subset=list(label_cols))
    )
    texts = documents.select("doc_id", col("text").cast("string")).dropna()
    texts = texts.withColumn("text_hash", xxhash64("text"))
    eligible = texts.withColumn("bytes", octet_length("text")).where(
        col("bytes") <= config.max_bytes
    )
    grouped = (
        eligible.drop("text")
        .join(doc_labels, "doc_id")
        .groupBy("text_hash", "bytes", *label_cols)
    )
    deduplicated, metrics = compact_with_metrics(
        grouped.agg(F.min("doc_id").alias("doc_id"))
    )
    # Downsample first so that the limit doesn't merge a full-size sample from every partition.
    stride = max(1, metrics["count"] // (2 * config.max_rows))
    downsampled = deduplicated.where(pmod(xxhash64("doc_id"), stride) == 0)
    sort_keys = xxhash64("doc_id"), "text_hash"
    selected = downsampled.orderBy(*sort_keys).limit(config.max_rows)
    # All remaining rows share one partition key, so this is a running total over the whole bounded sample.
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy(pmod(sort_keys[0], stride)).orderBy(*sort_keys)
    )
    selected = (
        selected.withColumn("bytes", cumulative_bytes)
        .where(col("bytes") <= config.max_bytes)
        .drop("bytes")
    )
    # Deduplicate again, since the documents may contain duplicate rows.
    sample = (
        texts.join(broadcast(selected), ["doc_id", "text_hash"])
        .drop("doc_id")
        .distinct()
    )
    return checkpoint_with_metrics(sample, **_class_count_columns(label_cols))


def _class_count_columns(label_cols: Sequence[str]) -> dict[str, Column]:
    return {
        f"{name}_{value}": count_if(col(name) == value)
        for name in label_cols
        for value in (True, False)
    }


def _select_candidate_features(
    sample: DataFrame,
    label_cols: list[str],
    class_counts: dict[str, int],
    config: TrainingConfig,
) -> pa.Array:
    """Return the sorted hashes of all features positively associated with any category."""
    featurized = with_arrow_columns(
        sample, _extract_distinct_features, "features array<long>", col("text")
    )
    counts = featurized.select(
        explode("features").alias("feature"), *label_cols
    ).groupBy("feature")
    counts = counts.agg(
        *(count.alias(name) for name, count in _class_count_columns(label_cols).items())
    )
    statistics = {}
    for name in label_cols:
        count_cols = [f"{name}_{value}" for value in (True, False)]
        statistics[name] = _g_statistic(
            *map(col, count_cols),
            *(lit(class_counts[key] or 0) for key in count_cols),
            F,
        )
    candidates = counts.select(
        "feature", *(value.alias(name) for name, value in statistics.items())
    )
    candidates = candidates.where(
        array_max(array(*label_cols))
        >= _SHORTLIST_THRESHOLD_FACTOR * config.min_statistic
    )
    return pa.array(
        np.sort(candidates.select("feature").toArrow()["feature"].to_numpy()),
        pa.int64(),
    )


def _collect_sample_features(
    sample: DataFrame, label_cols: list[str], vocabulary: pa.Array
) -> pa.Table:
    """Collect the sample's in-vocabulary features as ``(text_hash, features, counts, n_words, labels...)``."""

    def featurize(texts: pa.Array) -> tuple:
        counts, n_words = _count_features(texts, vocabulary)
        return (
            to_list_array(counts.features, counts.offsets),
            to_list_array(counts.values.astype(np.int32), counts.offsets),
            n_words,
        )

    featurized = with_arrow_columns(
        sample,
        featurize,
        "features array<int>, counts array<int>, n_words long",
        col("text"),
    )
    return (
        featurized.drop("text")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("text_hash", *label_cols)])
    )


def _g_statistic(pos_counts, neg_counts, pos_total, neg_total, backend):
    """Compute the signed likelihood-ratio statistic, which is negative if a feature is rarer in the positive class.

    The counts are Spark columns or NumPy arrays, and ``backend`` is the matching module (``F`` or ``np``).
    """

    def weighted_entropy(count_a, count_b):
        terms = (1, count_a + count_b), (-1, count_a), (-1, count_b)
        return sum(sign * count * backend.log(count + 1e-12) for sign, count in terms)

    absent_entropy = weighted_entropy(pos_total - pos_counts, neg_total - neg_counts)
    direction = backend.sign(pos_counts * neg_total - neg_counts * pos_total)
    return (
        2
        * direction
        * (
            weighted_entropy(pos_total, neg_total)
            - weighted_entropy(pos_counts, neg_counts)
            - absent_entropy
        )
    )


def _log_ratio(
    pos_counts: np.ndarray, neg_counts: np.ndarray, pos_total: float, neg_total: float
) -> np.ndarray:
    """Compute the smoothed log ratio of each feature's frequency in the positive and negative classes."""
    return np.log((pos_counts + 0.5) / (pos_total + 1)) - np.log(
        (neg_counts + 0.5) / (neg_total + 1)
    )


class _DesignMatrix:
    """The sample's features, stored by row for prediction and by column for fitting."""

    def __init__(self, matrix: SparseFeatures, n_features: int, config: TrainingConfig):
        self.bags, self._training = matrix, config
        order = np.argsort(matrix.features, kind="stable")
        rows = offsets_to_segment_ids(matrix.offsets).astype(np.int32)[order]
        values = matrix.values[order]
        column_offsets = lengths_to_offsets(
            np.bincount(matrix.features, minlength=n_features)
        )
        self._columns = [
            (rows[start:stop], values[start:stop])
            for start, stop in pairwise(column_offsets)
        ]

    def fit(self, target: np.ndarray, previous_probs: np.ndarray) -> CategoryClassifier:
        """Select features and fit a classifier on the rows whose ``target`` is not NaN."""
        weights = np.zeros(len(self._columns), np.float32)
        is_labelled = ~np.isnan(target)
        if not is_labelled.any():
            return CategoryClassifier(
                weights, np.zeros(previous_probs.shape[1]), -np.inf
            )
        statistic, scale = self._evidence(target)
        selected = np.argsort(-statistic, kind="stable")[
            : np.count_nonzero(statistic >= self._training.min_statistic)
        ]
        columns = [(np.arange(len(target)), probs) for probs in previous_probs.T] + [
            self._columns[index] for index in selected
        ]
        scales = np.append(
            np.full(previous_probs.shape[1], _CHAINED_PROBABILITY_SCALE),
            scale[selected],
        )
        coefficients, intercept = fit_logistic(
            columns, target, self._training.l1, self._training.l2, scales
        )
        weights[selected] = coefficients[previous_probs.shape[1] :]
        return CategoryClassifier(
            weights, coefficients[: previous_probs.shape[1]], intercept
        )

    def kinds(self, target: np.ndarray, count: int) -> list[np.ndarray]:
        """Split the positive rows into ``count`` clusters by their significant features; return a target for each."""
        if not count:
            return []
        (statistic, scale), positive_rows = self._evidence(target), np.flatnonzero(
            target == 1
        )
        starts = self.bags.offsets[positive_rows]
        lengths = np.diff(self.bags.offsets)[positive_rows]
        features = self.bags.features[concat_ranges(starts, lengths)]
        significant = np.flatnonzero(
            statistic[features] >= self._training.min_statistic
        )
        features = features[significant]
        offsets = np.searchsorted(significant, lengths_to_offsets(lengths))
        cluster_ids = np.full(len(target), -1)
        cluster_ids[positive_rows] = cluster_rows(
            features, offsets, scale[features] ** 2, count
        )
        return [target * (cluster_ids == cluster_id) for cluster_id in range(count)]

    def _evidence(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's G-statistic and scaled log ratio for the positive class of ``target``."""
        class_masks = target == 1, target == 0
        doc_freqs = [
            np.array([np.count_nonzero(mask.take(rows)) for rows, _ in self._columns])
            for mask in class_masks
        ]
        counts = *doc_freqs, *map(np.count_nonzero, class_masks)
        return (
            _g_statistic(*counts, np),
            _log_ratio(*counts) / _STRONG_FEATURE_LOG_RATIO,
        )
