"""Language identification using the character model with the lowest cross-entropy, with calibrated rejection."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_distinct,
    create_map,
    explode,
    lit,
    overlay,
    pmod,
    substr,
    substring,
    when,
    xxhash64,
)

from seriesmill.llm.kneser_ney import (
    MAX_ORDER,
    NGramExtractor,
    SharedModels,
    as_columns,
    count_ngrams,
    estimate_models,
    share_models,
    with_scores,
)
from seriesmill.llm.tasks import valid_text

UNDETERMINED = "und"

# A model key is a prefix plus the language. Final models use all texts; trial models exclude the calibration set.
_FINAL, _TRIAL = "+", "-"
_MIN_STRIDE = 10
_SHARPNESS_GRID = np.geomspace(1e-3, 30, 60)
_PREDICTION_SCHEMA = "language string, best_language string, confidence double, cross_entropy double, rejected boolean"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and cross-entropy thresholds, with an inverse temperature for confidence scores."""

    grams: NGramExtractor
    models: SharedModels
    sharpness: float
    max_entropies: np.ndarray


def train_language_models(
    labelled_df: DataFrame,
    order: int = MAX_ORDER,
    grams_per_shard: int = 1_000_000,
    false_rejection_rate: float = 0.01,
    max_calibration_rows: int = 20_000,
) -> LanguageModels:
    """Train a Kneser-Ney model for each ``lang`` on the full ``text`` of every row.

    Rows with no ``lang`` or no letters are ignored, duplicates are counted each time, and empty input yields no models.
    Models are unpruned and stored in files of about ``grams_per_shard`` n-grams, using at most 32 bytes per n-gram.

    For calibration, trial models score a holdout set selected by content hash: 10% of the texts, or about
    ``max_calibration_rows`` if that is fewer. Languages with too few samples are sampled at a higher rate, up to 10%.
    The holdout scores set the confidence scale by maximum likelihood, and a per-language cross-entropy threshold that
    ``false_rejection_rate`` of its texts exceed. A language has no threshold only if even a 10% sample is too small.
    """
    extractor = NGramExtractor(order)
    texts_df = labelled_df.select(
        col("lang").cast("string"), _text_if_has_letters().alias("text")
    ).dropna()
    stride = _calibration_stride(texts_df, false_rejection_rate, max_calibration_rows)
    is_holdout = pmod(xxhash64("text"), stride) == 0
    model_key = concat(when(is_holdout, _FINAL).otherwise(_TRIAL), "lang")
    counts_df = count_ngrams(texts_df.select(model_key.alias("key"), "text"), extractor)
    # Trial model counts also contribute to the final model.
    keys = array_distinct(array("key", overlay("key", lit(_FINAL), 1)))
    entries_df = estimate_models(counts_df.withColumn("key", explode(keys)), order)
    entries_df = entries_df.withColumns(
        {"kind": substring("key", 1, 1), "key": substr("key", lit(2))}
    )
    final_models, trial_models = (
        share_models(entries_df.where(col("kind") == kind), grams_per_shard)
        for kind in (_FINAL, _TRIAL)
    )

    holdout_df = texts_df.where(is_holdout & col("lang").isin(list(trial_models)))
    entropies, lengths, labels = _score_texts(holdout_df, extractor, trial_models)
    label_entropies = entropies[np.arange(len(labels)), labels]
    thresholds = {
        lang: _conformal_upper_bound(
            label_entropies[labels == index], false_rejection_rate
        )
        for index, lang in enumerate(trial_models)
    }
    max_entropies = np.array([thresholds.get(lang, np.inf) for lang in final_models])
    return LanguageModels(
        extractor,
        final_models,
        _fit_sharpness(entropies, lengths, labels),
        max_entropies,
    )


def identify_languages(
    documents: DataFrame, models: LanguageModels, min_confidence: float = 0.5
) -> DataFrame:
    """Add ``language``, ``best_language``, ``confidence``, ``cross_entropy`` and ``rejected``, using only ``text``.

    ``best_language`` has the lowest cross-entropy, with ties broken by name. ``language`` is the same, or ``und`` if
    the text is ``rejected`` for exceeding that language's cross-entropy threshold or falling below ``min_confidence``.
    Both are ``und``, with confidence 0, if the text is null or has no letters, or if there are no models.

    Each text is scored independently and in full, so duplicates and empty input need no special handling. Runs in one
    scan without a shuffle, regardless of model size. Existing columns with the output names are overwritten.
    """
    return with_scores(
        documents,
        _text_if_has_letters(),
        models.grams,
        models.models,
        _build_classifier(models, min_confidence),
        _PREDICTION_SCHEMA,
    )


def _build_classifier(
    models: LanguageModels, min_confidence: float
) -> Callable[..., tuple]:
    """Return a function that maps scores to the output columns of :func:`identify_languages`."""
    languages = list(models.models)
    sharpness = models.sharpness
    max_entropies = models.max_entropies

    def classify(entropies: np.ndarray, lengths: np.ndarray) -> tuple:
        if not languages:
            return tuple(
                [value] * len(lengths)
                for value in (UNDETERMINED, UNDETERMINED, 0.0, None, True)
            )
        best_idx = entropies.argmin(axis=1)
        best_entropy = entropies.min(axis=1)
        is_empty = lengths == 0
        confidence = np.where(
            is_empty,
            0,
            np.exp(_log_posteriors(entropies, lengths, sharpness).max(axis=1)),
        )
        rejected = (
            is_empty
            | (best_entropy > max_entropies[best_idx])
            | (confidence < min_confidence)
        )
        best_language = np.where(
            is_empty, UNDETERMINED, np.array(languages, object)[best_idx]
        )
        return (
            np.where(rejected, UNDETERMINED, best_language),
            best_language,
            confidence,
            pa.array(best_entropy, mask=is_empty),
            rejected,
        )

    return classify


def _text_if_has_letters() -> Column:
    return when(col("text").rlike(r"\p{L}"), valid_text())


def _calibration_stride(
    texts_df: DataFrame, false_rejection_rate: float, target_rows: int
) -> Column:
    """Return the sampling stride n for each row's ``lang``: one in n distinct texts is held out for calibration."""
    sizes = dict(
        texts_df.groupBy("lang").agg(count_distinct(xxhash64("text"))).collect()
    )
    global_stride = math.ceil(sum(sizes.values()) / target_rows)
    # A threshold needs 1 / false_rejection_rate texts. Hash sampling with this target size leaves a margin of over
    # five standard deviations.
    min_samples = 2 / false_rejection_rate + 25 if false_rejection_rate else 1
    strides = {
        lang: max(_MIN_STRIDE, min(global_stride, int(size / min_samples)))
        for lang, size in sizes.items()
    }
    stride_map = create_map(*(lit(value) for pair in strides.items() for value in pair))
    return stride_map.cast("map<string, long>")[col("lang")]


def _score_texts(
    texts_df: DataFrame, grams: NGramExtractor, models: SharedModels
) -> tuple:
    """Return the cross-entropies, symbol count and true language index of each distinct text."""
    scored_df = with_scores(
        texts_df,
        col("text"),
        grams,
        models,
        as_columns,
        "entropies array<double>, length long",
    )
    sample = scored_df.withColumn("text", xxhash64("text")).distinct().toArrow()
    sample = sample.sort_by([("text", "ascending"), ("lang", "ascending")])
    lang_to_index = {lang: index for index, lang in enumerate(models)}
    entropies = np.array(sample["entropies"].to_pylist()).reshape(
        len(sample), len(lang_to_index)
    )
    labels = np.array([lang_to_index[lang] for lang in sample["lang"].to_pylist()], int)
    return entropies, sample["length"].to_numpy(), labels


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute log posteriors, scaling cross-entropies by sqrt(length) as their standard error shrinks at that rate."""
    logits = -sharpness * np.sqrt(lengths)[:, None] * entropies
    return np.minimum(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True), 0)


def _fit_sharpness(
    entropies: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> float:
    """Fit temperature scaling, with Platt-style label smoothing to avoid overconfidence on an error-free sample."""
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(entropies.shape[1])[
        labels
    ] + smoothing / entropies.shape[1]
    return max(
        _SHARPNESS_GRID,
        key=lambda sharpness: (
            targets * _log_posteriors(entropies, lengths, sharpness)
        ).sum(),
    )


def _conformal_upper_bound(values: np.ndarray, alpha: float) -> float:
    """Return the split-conformal bound that a new exchangeable value exceeds with probability at most ``alpha``."""
    rank = math.ceil((len(values) + 1) * (1 - alpha))
    return np.sort(values)[rank - 1] if 1 <= rank <= len(values) else np.inf
