"""Tests for benchmark decontamination against a brute-force n-gram search. All benchmark items are synthetic."""

import random
import re

import pytest

from seriesmill.llm import decontamination
from seriesmill.llm.decontamination import drop_contaminated, find_contamination
from seriesmill.llm.shared_files import open_file
from seriesmill.storage.files import write_records
from tests.llm.support import (
    TEXT_SCHEMA,
    ascii_lower,
    conflicting_columns_preserved,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_query_plan, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def brute_force(text, items, window_size):
    def tokenize(raw_text):
        return re.findall(r"[^\0-/:-`{-\x7f]+", ascii_lower(raw_text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(window_size, len(item))
        windows = [
            item[start : start + width] for start in range(len(item) - width + 1)
        ]
        for start in range(len(words) if item else 0):
            if words[start : start + width] in windows:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_benchmark_bytes", [1 << 20, 150])
def test_matches_brute_force_regardless_of_benchmark_sharding(
    spark, max_benchmark_bytes
):
    rng = random.Random(0)

    def make_text(max_words):
        return "".join(
            rng.choices(
                ["a ", "A,", "b\n", "é_", "É ", "7 - "], k=rng.randint(3, max_words)
            )
        )

    items = [
        *((item_id, make_text(9)) for item_id in range(5, 25)),
        (5, "b b b"),
        (None, "7 7 7"),
        (30, None),
        (31, "?!"),
    ]
    texts = [make_text(150) for _ in range(60)]
    result_df = find_contamination(
        make_texts_df(spark, texts),
        make_df(spark, ITEM_SCHEMA, items),
        4,
        ["text"],
        max_benchmark_bytes,
    )
    expected = [
        (doc_id, *brute_force(text, items, 4)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
    assert get_query_plan(result_df).count(
        "Python"
    ) == 1 and "ExistingRDD" not in get_query_plan(result_df)


def test_50mb_benchmark_builds_single_compact_automaton(spark, out, monkeypatch):
    files = []
    original_distribute = decontamination.distribute
    monkeypatch.setattr(
        decontamination,
        "distribute",
        lambda *args: files.append(args[1]) or original_distribute(*args),
    )
    words = "transform(sequence(1, 100), place -> conv(pmod(hash(id, place), 50000) + 2000000, 10, 36))"
    benchmark_df = spark.range(85_000).selectExpr(
        "id AS item_id", f"array_join({words}, ' ') AS text"
    )
    benchmark_df = write_records(benchmark_df, out)
    contaminated_df = benchmark_df.where("item_id % 5000 = 0").selectExpr(
        "item_id", "'so ' || substr(text, 61, 72) AS text"
    )

    result_df = find_contamination(contaminated_df, benchmark_df).selectExpr(
        "n_words", "n_hit", "item_ids = array(string(item_id))"
    )
    assert collect_tuples(result_df) == [(13, 12, True)] * 17
    (file,) = map(open_file, files)
    assert file.size() < 4 * 85_000 * 600


def test_spans_index_original_text_for_question_and_answer_matches(spark):
    benchmark_df = make_df(
        spark,
        "item_id int, question string, answer string",
        [(1, "Who mills café?", "The miller")],
    )
    text = "😀 über:  WHO  mills\ncafé? Not I; the, Miller."
    result_df = find_contamination(
        make_texts_df(spark, [text]), benchmark_df, text_columns=["question", "answer"]
    )
    assert "Exchange" not in get_query_plan(result_df)
    assert [text[span.start : span.end] for span in result_df.first().spans] == [
        "WHO  mills\ncafé",
        "the, Miller",
    ]


def test_handles_edge_cases(spark):
    clean_rows = [(1, None), (2, ""), (None, "red"), (3, "fox"), (3, "fox")]
    documents_df = add_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, [*clean_rows, (4, "word " * 600_000 + "red fox")]),
        "n_hit",
        "spans",
    )
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, "red fox")] * 2)

    contaminated_rows = (
        find_contamination(documents_df, benchmark_df).where("n_hit > 0").collect()
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in contaminated_rows] == [
        (600_002, 2, ["1"])
    ]
    retained_rows = drop_contaminated(documents_df.coalesce(1), benchmark_df).collect()
    assert conflicting_columns_preserved(contaminated_rows + retained_rows) and {
        row.n_hit for row in retained_rows
    } == {"mine"}
    assert_same_rows([row[:2] for row in retained_rows], clean_rows)
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 6
    assert find_contamination(documents_df.limit(0), benchmark_df).collect() == []
