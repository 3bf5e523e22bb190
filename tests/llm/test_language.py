"""Tests for language identification using a recursive Kneser-Ney reference and held-out text in synthetic languages."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seriesmill.llm.kneser_ney import (
    NGramExtractor,
    count_ngrams,
    cross_entropies,
    estimate_models,
    probabilities,
    share_models,
)
from seriesmill.llm.language import identify_languages, train_language_models
from tests.llm.support import (
    TEXT_SCHEMA,
    conflicting_columns_preserved,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import make_df, get_query_plan

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "north": "ka ri to na shi ke",
    "south": "la re mé so na ti",
    "east": "ка ри то на 𠀀 𠀁",
    "unseen": "zu kr xo ta",
}


def generate_text(lang: str, seed: int, n_words: int = 25) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def char_ngrams(text: str) -> list[str]:
    padded = "   " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (lang, generate_text(lang, seed))
        for lang in ("north", "south", "east")
        for seed in range(600)
    ]
    edge_case_rows = [(None, "unlabelled"), ("blank", None), ("blank", "12 !"), rows[0]]
    return train_language_models(
        add_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows)),
        false_rejection_rate=0.05,
    )


def test_cross_entropy_matches_reference_and_probabilities_sum_to_one_for_any_shard_count(
    spark,
):
    training_texts = [
        generate_text("south", seed, 6).title() + "!" for seed in range(12)
    ]
    extractor = NGramExtractor(4)
    counts_df = count_ngrams(
        make_df(
            spark,
            "key string, text string",
            [("south", text) for text in training_texts],
        ),
        extractor,
    )
    model_entries = estimate_models(counts_df, 4)
    unsharded, sharded = (
        share_models(model_entries, shard_size) for shard_size in (10_000, 20)
    )

    texts = ["Lare, MÉso 12 nati", " zula ", "a"]
    reference_counts = Counter(
        ngram for text in training_texts for ngram in char_ngrams(text)
    )
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(reference_counts, ngram))
                for ngram in char_ngrams(text)
            ]
        )
        for text in texts
    ]
    unsharded_entropies, sharded_entropies = (
        cross_entropies(pa.array(texts), extractor, models)[0][:, 0]
        for models in (unsharded, sharded)
    )
    assert (
        unsharded_entropies == pytest.approx(expected)
        and len(sharded.shards) >= 10
        and (sharded_entropies == unsharded_entropies).all()
    )
    for ngram in extractor.of(pa.array(["lare zu"]))[0]:
        continuations = (ngram >> np.uint64(16) << np.uint64(16)) + np.arange(
            1, 1 << 16, dtype=np.uint64
        )
        totals = [
            probs.sum()
            for models in (unsharded, sharded)
            for probs in probabilities(continuations, 4, models)
        ]
        assert totals == pytest.approx([1, 1], abs=1e-4)


def test_identification_is_independent_of_shard_count_and_uses_single_scan(spark):
    labelled_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [
            (lang, generate_text(lang, seed))
            for lang in ("north", "east")
            for seed in range(200)
        ],
    )
    texts = [generate_text(lang, 1000) for lang in SYLLABLES] * 2 + [None, "", "12"]
    documents_df = add_conflicting_columns(
        make_texts_df(spark, texts), "language", "digest", "_bits", "_length"
    )
    trained_models = [
        train_language_models(labelled_df, 4, shard_size, 0.2)
        for shard_size in (1_000_000, 300)
    ]
    unsharded_rows, sharded_rows = (
        identify_languages(documents_df, models).orderBy("doc_id").collect()
        for models in trained_models
    )
    assert [row.asDict() for row in sharded_rows] == [
        pytest.approx(row.asDict()) for row in unsharded_rows
    ]
    assert trained_models[1].max_entropies == pytest.approx(
        trained_models[0].max_entropies
    )
    assert len(trained_models[1].models.shards) > 2
    plan = get_query_plan(identify_languages(documents_df, trained_models[1]))
    assert plan.count("Scan") == plan.count("Python") == 1 and "Exchange" not in plan


def test_identifies_known_languages_and_rejects_unseen_language(spark, models):
    rows = [
        (lang, generate_text(lang, seed))
        for lang in SYLLABLES
        for seed in range(1000, 1100)
    ]
    predictions_df = identify_languages(make_df(spark, LABELLED_SCHEMA, rows), models)
    assert "Exchange" not in get_query_plan(predictions_df)
    results = predictions_df.collect()
    known_lang_rows = [row for row in results if row.lang != "unseen"]

    assert all(
        row.best_language == row.lang and 0.9 < row.confidence <= 1
        for row in known_lang_rows
    )
    assert np.mean([row.rejected for row in known_lang_rows]) < 0.12
    assert {row.language for row in results if row.lang == "unseen"} == {"und"}


def test_calibrates_entropy_threshold_for_underrepresented_language(spark):
    sizes = {"north": 10_000, "south": 1500}
    rows = [
        (lang, generate_text(lang, seed, 8))
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    models = train_language_models(
        make_df(spark, LABELLED_SCHEMA, rows + rows[-1:] * 5000),
        max_calibration_rows=200,
    )
    # Synthetic gibberish whose best match is the underrepresented language.
    row = identify_languages(
        make_texts_df(spark, ["llmméé ssll éémm lléé"]), models, min_confidence=0
    ).first()
    assert np.isfinite(models.max_entropies).tolist() == [True, True]
    assert (row.best_language, row.language) == ("south", "und")


def test_handles_edge_cases(spark, models):
    long_text = (
        generate_text("north", 0, 2000) + f" {generate_text('south', 0, 1000)}" * 500
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 😀"),
        *[(None, generate_text("east", 0))] * 2,
        (4, long_text),
    ]
    results = identify_languages(
        add_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows), "language"), models
    ).collect()
    assert conflicting_columns_preserved(results) and list(models.models) == [
        "east",
        "north",
        "south",
    ]
    assert [row.best_language for row in results] == [
        "und",
        "und",
        "und",
        "east",
        "east",
        "south",
    ]
    assert [(row.language, row.confidence) for row in results[:3]] == [("und", 0.0)] * 3
    assert identify_languages(make_texts_df(spark, []), models).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([("b", "same"), ("a", "same")], ("a", 0.5))],
)
def test_handles_empty_training_data_and_tied_models(spark, rows, expected):
    row = identify_languages(
        make_texts_df(spark, ["same"]),
        train_language_models(make_df(spark, LABELLED_SCHEMA, rows)),
    ).first()
    assert (row.best_language, round(row.confidence, 9)) == expected
