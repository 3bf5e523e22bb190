"""Tests for the toxicity classifier chain on held-out texts. The offensive words are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from seriesmill.llm import toxicity
from seriesmill.llm.logistic import fit_logistic, sigmoid
from seriesmill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_chain,
)
from seriesmill.llm.words import SPLIT_ON_PUNCTUATION, Words
from tests.llm.support import (
    TEXT_SCHEMA,
    ascii_lower,
    conflicting_columns_preserved,
    random_words,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

LABEL_SCHEMA = "doc_id long, insult int, threat int, severe int"
CATEGORIES = ["insult", "threat", "severe"]
INSULTS = ["snorp", "Gruzzle,", "wumph"]
THREATS = ["zonk!", "quox"]
PLAIN = random_words(0, 200)


def example(seed: int) -> tuple[str, int, int, int]:
    rng = random.Random(seed)
    insult = rng.random() < 0.3
    threat = rng.random() < 0.3
    words = (
        rng.choices(PLAIN, k=30)
        + [rng.choice(INSULTS)] * insult
        + [rng.choice(THREATS)] * threat
    )
    return (
        " ".join(rng.sample(words, len(words))),
        int(insult),
        int(threat),
        int(insult and threat),
    )


def train(spark, examples, **options):
    texts = enumerate(text for text, *_ in examples)
    documents = make_df(
        spark, TEXT_SCHEMA, [*texts, (None, "snorp"), (-1, None), (-2, "zonk")]
    )
    labels = [(doc_id, *targets) for doc_id, (_, *targets) in enumerate(examples)]
    edge_cases = [(None, 0, 0, 0), (-1, 1, 1, 1), (-2, None, 1, None), *labels[:1]]
    return train_chain(
        add_conflicting_columns(documents),
        make_df(spark, LABEL_SCHEMA, labels + edge_cases),
        CATEGORIES,
        TrainingConfig(**options),
    )


@pytest.fixture(scope="module")
def chain(spark):
    return train(spark, [example(seed) for seed in range(900)], max_rows=700)


def test_every_category_is_accurate_on_held_out_texts(spark, chain):
    examples = [example(seed) for seed in range(1000, 1300)]
    scored = score_toxicity(
        make_texts_df(spark, [text for text, *_ in examples]), chain
    )
    probs = np.array(
        collect_tuples(scored.select(*(f"p_{name}" for name in CATEGORIES)))
    )
    assert ((probs > 0.5) == np.array([labels for _, *labels in examples])).mean(
        axis=0
    ).min() >= 0.99
    assert (chain.links["severe"].earlier > 0).all()


def dense_chain_probabilities(chain, texts):
    """Compute reference probabilities for the chain from a dense feature count matrix, built word by word."""
    feature_index = {
        feature: index for index, feature in enumerate(chain.vocabulary.to_pylist())
    }
    matrix, (mean_len, max_len) = np.zeros((len(texts), len(feature_index))), (
        chain.lengths.mean,
        chain.lengths.longest,
    )
    tokenized = [re.findall(r"[^\0-/:-`{-\x7f]+", ascii_lower(text)) for text in texts]
    distinct_words = list({word for words in tokenized for word in words})
    hashes, offsets = toxicity._hash_features(
        Words.of(pa.array(distinct_words), SPLIT_ON_PUNCTUATION)
    )
    features = dict(zip(distinct_words, np.split(hashes, offsets[1:-1])))
    for row, words in enumerate(tokenized):
        for feature, count in Counter(
            feature for word in words for feature in features[word].tolist()
        ).items():
            if feature in feature_index:
                matrix[row, feature_index[feature]] = (
                    2
                    * mean_len
                    * max(count / (mean_len + len(words)), 1 / (mean_len + max_len))
                )
    for classifier in chain.links.values():
        margins = (
            matrix @ np.append(classifier.weights, classifier.earlier)
            + classifier.intercept
        )
        matrix = np.column_stack([matrix, np.exp(-np.logaddexp(0, -margins))])
    return matrix[:, len(feature_index) :]


def without_earlier_links(chain):
    return replace(
        chain,
        links={
            name: replace(classifier, earlier=0 * classifier.earlier)
            for name, classifier in chain.links.items()
        },
    )


def test_single_label_is_split_into_subtypes_and_predicted_from_them(spark):
    examples = [
        (text, insult, threat)
        for text, insult, threat, severe in map(example, range(1200))
        if not severe
    ]
    documents = make_texts_df(spark, [text for text, *_ in examples])
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        enumerate(sum(subtypes) for _, *subtypes in examples[:800]),
    )
    chain = train_chain(documents, labels, ["toxic"], kinds=2)
    texts = [text for text, *_ in examples[800:]]
    y_true = np.array([any(subtypes) for _, *subtypes in examples[800:]])

    probs = chain.predict(pa.array(texts))
    assert list(chain.links) == ["toxic_1", "toxic_2", "toxic"]
    assert probs == pytest.approx(dense_chain_probabilities(chain, texts), abs=1e-5)
    assert ((probs[:, :2] > 0.5).sum(axis=1) == y_true).all() and (
        (probs[:, 2] > 0.5) == y_true
    ).all()
    assert (probs - without_earlier_links(chain).predict(pa.array(texts)))[
        y_true, 2
    ].mean() > 0.1


def test_training_sample_respects_max_bytes(spark):
    documents = make_texts_df(spark, ["x" * 10_000, *(f"{i:0100}" for i in range(50))])
    labels = make_df(
        spark, "doc_id long, toxic int", [(doc_id, doc_id % 2) for doc_id in range(51)]
    )
    sample, _ = toxicity._sample_training_rows(
        documents, labels, {"label": "toxic"}, TrainingConfig(max_bytes=2050)
    )
    assert collect_tuples(sample.selectExpr("length(text)")) == [(100,)] * 20


def test_drop_toxic_keeps_rows_with_score_equal_to_threshold(spark):
    documents = make_texts_df(spark, ["one", "other"])
    chain = train_chain(
        documents, make_df(spark, "doc_id long, toxic int", [(0, 0), (1, 1)]), ["toxic"]
    )
    assert [
        drop_toxic(documents, chain, ["toxic"], threshold).count()
        for threshold in (0.5, 0.499)
    ] == [2, 0]


def test_downstream_classifiers_train_on_out_of_fold_predictions(spark, monkeypatch):
    calls, fit = [], toxicity._DesignMatrix.fit
    monkeypatch.setattr(
        toxicity._DesignMatrix,
        "fit",
        lambda design, *args: calls.append(args) or fit(design, *args),
    )
    # Texts share no words, so a model can only predict the labels of rows it was trained on.
    train(
        spark,
        [(" ".join(random_words(seed, 3)), *[seed % 2] * 3) for seed in range(200)],
        min_statistic=0.5,
    )
    y_true, upstream_probs = calls[-1]
    assert ((upstream_probs[:, 0] > 0.5) == y_true).mean() < 0.7


def test_fit_logistic_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = (rng.random((500, 6)) < 0.3).astype(float)
    y_true = (rng.random(500) < sigmoid(design @ [3, -2, 1, 0, 0, 0] - 1)).astype(float)
    weights, intercept = fit_logistic(
        [(np.flatnonzero(col), col[col > 0]) for col in design.T], y_true, l1=6, l2=1
    )
    gradient = design.T @ (y_true - sigmoid(design @ weights + intercept)) - weights
    assert gradient[weights != 0] == pytest.approx(
        6 * np.sign(weights[weights != 0]), abs=0.5
    )
    assert (weights == 0).any() and (np.abs(gradient[weights == 0]) <= 6.5).all()


def test_fit_logistic_converges_when_full_newton_steps_overshoot():
    y_true = np.array([1.0] * 6 + [0.0] * 4 + [1.0] * 10 + [0.0] * 980)
    (weight,), intercept = fit_logistic(
        [(np.arange(10), np.full(10, 10.0))], y_true, l1=0, l2=1e-6
    )
    assert sigmoid(np.array([10 * weight + intercept, intercept])) == pytest.approx(
        [0.6, 0.01], abs=0.01
    )


def test_fit_with_masked_rows_and_scales_matches_fit_on_scaled_subset():
    rng = np.random.default_rng(1)
    design = rng.random((300, 3))
    scales = np.array([0.5, 1, 2])
    y_true = (rng.random(300) < sigmoid(design @ [3, -2, 1] - 1)).astype(float)
    y_masked = np.where(np.arange(300) < 200, y_true, np.nan)
    weights, intercept = fit_logistic(
        [(np.arange(300), col) for col in design.T], y_masked, 1, 1, scales
    )
    subset_fit = fit_logistic(
        [(np.arange(200), col) for col in (design[:200] * scales).T], y_true[:200], 1, 1
    )
    assert [*weights / scales, intercept] == pytest.approx(np.append(*subset_fit))


def test_term_frequency_is_normalized_by_text_length(spark):
    def make_rant_or_article(seed: int) -> tuple[str, int, int, int]:
        rng, is_rant = random.Random(seed), seed % 4 == 0
        length, mentions = (30, 3) if is_rant else (600, rng.choice([0, 0, 3]))
        return (
            " ".join(rng.choices(PLAIN[:3], k=length) + ["snorp"] * mentions),
            int(is_rant),
            0,
            0,
        )

    chain = train(spark, [make_rant_or_article(seed) for seed in range(300)])
    held_out = [make_rant_or_article(seed) for seed in range(300, 400)]
    scored = score_toxicity(
        make_texts_df(spark, [text for text, *_ in held_out]), chain
    ).collect()
    assert [row.p_insult > 0.5 for row in scored] == [
        bool(is_rant) for _, is_rant, *_ in held_out
    ]


def test_insult_is_detected_when_padded_with_benign_words(spark):
    examples = [
        (text + " thanks" * (not labels[0]), *labels)
        for text, *labels in map(example, range(400))
    ]
    documents = make_texts_df(spark, [" ".join(["snorp", *["thanks"] * 20])])
    assert score_toxicity(documents, train(spark, examples)).first().p_insult > 0.5


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near copies"])
def test_heavily_duplicated_long_texts_do_not_degrade_insult_detection(spark, ending):
    long_examples = [
        (" ".join(random_words(seed, 1500)), *labels)
        for seed, labels in ((1, (1, 0, 0)), (2, (0, 1, 1)))
    ]
    duplicates = [
        (text + ending.format(i), *labels)
        for text, *labels in long_examples
        for i in range(300)
    ]
    chain = train(spark, [*map(example, range(600)), *duplicates])
    held_out = [example(seed) for seed in range(1000, 1200)]
    scored = score_toxicity(
        make_texts_df(spark, [text for text, *_ in held_out]), chain
    ).collect()
    assert (
        sum(
            (row.p_insult > 0.5) != insult
            for row, (_, insult, *_) in zip(scored, held_out)
        )
        == 0
    )


def test_training_sample_is_deduplicated(spark):
    examples = [example(seed) for seed in range(300)]
    baseline, with_duplicates = (
        train(spark, examples + examples[:1] * copies, max_rows=400)
        for copies in (0, 5000)
    )
    assert with_duplicates.vocabulary == baseline.vocabulary
    assert with_duplicates.links["insult"].weights == pytest.approx(
        baseline.links["insult"].weights
    )


def test_handles_edge_case_rows(spark, chain):
    long_text = " ".join(PLAIN * 2000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, PLAIN[0]),
        *[(3, PLAIN[1])] * 2,
        (4, long_text),
    ]
    documents = add_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, [*clean_rows, (5, f"{long_text} SNORP")]),
        "p_insult",
    )
    filtered_rows = drop_toxic(documents, chain, CATEGORIES).collect()
    assert conflicting_columns_preserved(filtered_rows) and {
        row.p_insult for row in filtered_rows
    } == {"mine"}
    assert_same_rows([row[:2] for row in filtered_rows], clean_rows)
    assert score_toxicity(documents.limit(0), chain).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], (0.0, 0.0, 0.0)), ([(0, 0, 1, None)], (0.25, 0.75, 0.0))],
)
def test_handles_single_class_and_unlabelled_categories(spark, labels, expected):
    documents = make_texts_df(spark, ["snorp"])
    chain = train_chain(documents, make_df(spark, LABEL_SCHEMA, labels), CATEGORIES)
    assert_same_rows(
        score_toxicity(documents, chain).drop("doc_id", "text"), [expected]
    )
