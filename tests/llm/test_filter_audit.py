"""Tests for the filter audit against a set-based reference that applies every permutation of the filters."""

import random
from itertools import permutations

import pytest
from pyspark.sql.functions import col, length

from seriesmill.llm.filter_audit import (
    DuplicateFilter,
    audit_filters,
    store_failing_ids,
)
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, make_df, get_query_plan, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def brute_force(ids_by_group, failing_ids, ids_by_label):
    rows = []
    for group, doc_ids in ids_by_group.items():
        for order in permutations(failing_ids):
            remaining = set(doc_ids)
            for step, name in enumerate(order, 1):
                failures = doc_ids & failing_ids[name]
                exclusive_failures = failures.difference(
                    *(failing_ids[other] for other in order if other != name)
                )
                removed, redundant, remaining = (
                    failures & remaining,
                    failures - remaining,
                    remaining - failures,
                )
                counts = map(
                    len,
                    (
                        remaining,
                        removed,
                        redundant,
                        exclusive_failures,
                        *(removed & ids for ids in ids_by_label.values()),
                    ),
                )
                rows.append((group, ">".join(order), step, *counts, name))
    shapley_totals = {(row[0], row[-1]): 0 for row in rows}
    for row in rows:
        shapley_totals[row[0], row[-1]] += row[4]
    return [(*row[:-1], shapley_totals[row[0], row[-1]], row[-1]) for row in rows]


def make_id_tables(spark, sets):
    """Build a DataFrame for each ID set, duplicating every ID and adding a null ID and an unmatched ID."""
    return {
        name: make_df(spark, "doc_id long", zip([*ids, *ids, None, -9]))
        for name, ids in sets.items()
    }


@pytest.mark.parametrize("sizes", [(120,), (0, 40, 150, 290)])
def test_step_counts_match_brute_force_for_all_filter_orders(spark, hot_keys, sizes):
    rng = random.Random(0)
    failing_ids = {f"f{size}": set(rng.sample(range(300), size)) for size in sizes}
    ids_by_label = {"good": set(rng.sample(range(300), 100)), "rare": set()}
    ids_by_lang = {"": {0}, "de": set(range(1, 40)), "en": set(range(40, 300))}
    documents_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, None, lang or None)
            for lang, ids in ids_by_lang.items()
            for doc_id in ids
        ],
    )
    report_df = audit_filters(
        documents_df,
        make_id_tables(spark, failing_ids),
        make_id_tables(spark, ids_by_label),
        "lang",
    )
    assert_same_rows(report_df, brute_force(ids_by_lang, failing_ids, ids_by_label))


def test_only_ids_and_counts_are_shuffled(spark, hot_keys):
    id_tables = make_id_tables(spark, {"a": {1}, "b": {2}})
    plan = get_query_plan(
        audit_filters(
            make_df(spark, DOCUMENT_SCHEMA, [(1, "", "en")]),
            id_tables,
            id_tables,
            "lang",
        )
    )
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert "LeftAnti" in plan and "LeftSemi" in plan and "NestedLoop" not in plan
    assert not any("doc_id" in line and "prefix" in line for line in shuffles)


def test_handles_edge_cases(spark, out):
    rows = [
        (1, None, None),
        (2, None, "en"),
        (3, "", "en"),
        *[(4, "twice", "en")] * 2,
        (5, "twice", "fr"),
    ]
    rows += [(5, "x" * 3_000_000, "en"), (None, "twice", "none")]
    documents_df = add_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "part", "prefix", "bit", "fact_0", "kept"
    )
    filters = {
        "long": length("text") > 5,
        "empty": col("text") == "",
        "copy": DuplicateFilter(col("text")),
    }

    failing_id_tables = store_failing_ids(documents_df, filters, f"{out}/all")
    expected = {"long": {5}, "empty": {3}, "copy": {5}}
    assert {
        name: collect_tuples(spark.read.parquet(f"{out}/all/{name}"))
        for name in filters
    } == {name: list(zip(ids)) for name, ids in expected.items()}
    report_df = audit_filters(documents_df, failing_id_tables, {}, "lang")
    assert_same_rows(
        report_df, brute_force({"": {1}, "en": {2, 3, 4, 5}}, expected, {})
    )

    empty_id_tables = store_failing_ids(documents_df.limit(0), filters, f"{out}/none")
    assert (
        audit_filters(documents_df.limit(0), empty_id_tables, {}, "lang").collect()
        == []
    )
    with pytest.raises(ValueError, match="filters"):
        audit_filters(documents_df, {}, {}, "lang")
