"""Test near-duplicate detection against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from seriesmill.llm import near_dedup, residuals
from seriesmill.llm.arrays import get_byte_buffer
from seriesmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from seriesmill.llm.overlap import shared_with_other_components
from tests.llm.support import (
    TEXT_SCHEMA,
    ascii_lower,
    conflicting_columns_preserved,
    random_words,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_query_plan, collect_tuples


def brute_force(texts):
    tokenized = [re.findall(r"[^ \t-\r]+", ascii_lower(text)) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for replacement in random_words(1000 + seed, n_edits):
        words[rng.randrange(len(words))] = replacement
    return words


@pytest.mark.parametrize("block_rows", [128, 3])
def test_components_match_brute_force_regardless_of_block_size(
    spark, hot_keys, block_rows
):
    chain = random_words(1, 200)
    passage = random_words(2, 60)
    groups = [
        [
            apply_random_edits(random_words(0, 100), seed % 6, seed)
            for seed in range(60)
        ],
        [chain[start : start + 74] for start in range(0, 100, 10)],
        [
            passage + random_words(100 + seed // 2, 20) + random_words(200 + seed, 8)
            for seed in range(30)
        ],
        [
            random_words(3, 104),
            random_words(3, 79),
            random_words(4, 104),
            random_words(4, 78),
        ],
    ]
    texts = [" ".join(words) for group in groups for words in group]
    texts += [
        "a b",
        "A\tb ",
        "a b c",
        "é",
        "É",
        "a b c d e",
        "a b c d e a b c d e",
        None,
        "",
        " \n",
        None,
    ]
    random.Random(0).shuffle(texts)
    assert_same_rows(
        near_duplicates(
            make_texts_df(spark, texts), SimilarityConfig(block_rows=block_rows)
        ),
        brute_force(texts),
    )


def test_large_clusters_and_shared_passages_skip_residual_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_dedup,
        "with_residuals",
        lambda *args: pytest.fail("members were left to compare"),
    )
    cluster_docs = [
        apply_random_edits(random_words(0, 150), 1, seed) for seed in range(300)
    ]
    shared_passage_docs = [
        random_words(1, 80) + random_words(2000 + seed, 40) for seed in range(300)
    ]
    result = near_duplicates(
        make_texts_df(spark, list(map(" ".join, cluster_docs + shared_passage_docs))),
        SimilarityConfig(block_rows=16),
    )
    assert result.where("kept").count() == 301


def make_templated_pages(count, seed=0):
    """Generate 300-word pages where every 20th word is a slot with 30 options. Typical pairwise similarity is 0.62."""
    rng = random.Random(seed)
    template = random_words(0, 300)
    slot_options = {
        position: random_words(position, 30) for position in range(10, 300, 20)
    }
    return [
        [
            rng.choice(slot_options.get(position, [word]))
            for position, word in enumerate(template)
        ]
        for _ in range(count)
    ]


def copy_template_choices(source, target, count, seed):
    """Return ``target`` with ``count`` slots copied from ``source``. Seven is just enough to make them near duplicates."""
    positions = random.Random(seed).sample(range(10, 300, 20), count)
    return [
        source[position] if position in positions else word
        for position, word in enumerate(target)
    ]


def test_second_level_banding_preserves_edges_between_templated_pages(
    spark, hot_keys, monkeypatch
):
    has_keys_flags = []
    original_remaining_links = near_dedup.remaining_links

    def spy_remaining_links(members, similarity):
        has_keys_flags.extend(
            has_keys
            for (has_keys,) in collect_tuples(members.selectExpr("size(keys) > 0"))
        )
        return original_remaining_links(members, similarity)

    monkeypatch.setattr(near_dedup, "remaining_links", spy_remaining_links)
    pages = make_templated_pages(400)
    targets = enumerate(make_templated_pages(60, 1))
    pages += [
        copy_template_choices(pages[seed], target, 6 + seed % 2, seed)
        for seed, target in targets
    ]
    pages += [page[:end] for page in pages[:5] for end in (230, 280)]
    texts = list(map(" ".join, pages))
    assert_same_rows(
        near_duplicates(make_texts_df(spark, texts), SimilarityConfig(block_rows=4)),
        brute_force(texts),
    )
    assert sum(has_keys_flags) > 400


def test_member_without_band_keys_is_compared_with_entire_group(spark):
    schema = "group long, id long, component long, n_shingles long, residual array<long>, keys array<long>"
    rows = [
        (0, i, i, 100, list(range(100 * i, 100 * i + 20 + i)), [i % 3])
        for i in range(1, 20)
    ]
    members = make_df(spark, schema, [*rows, (0, 0, 0, 100, [], [])])
    members = members.selectExpr(
        "*", "0.25D AS load", "true AS banded", "id = 19 AS settled"
    )
    linked_nodes = {
        node
        for edge in collect_tuples(
            residuals.remaining_links(members, SimilarityConfig())
        )
        for node in edge
    }
    assert linked_nodes == set(range(9))


def test_replicated_rows_scale_linearly_with_templated_page_count(spark, monkeypatch):
    replicated_row_counts = {1500: 0, 3000: 0}
    original_map_blocks = residuals.map_blocks
    for n_pages in replicated_row_counts:

        def spy_map_blocks(df, *args):
            replicated_row_counts[n_pages] += df.count()
            return original_map_blocks(df, *args)

        for module in (near_dedup, residuals):
            monkeypatch.setattr(module, "map_blocks", spy_map_blocks)
        pages = make_templated_pages(n_pages)
        pages[50:100] = [
            copy_template_choices(pages[seed], pages[50 + seed], 7, seed)
            for seed in range(50)
        ]
        result = near_duplicates(make_texts_df(spark, list(map(" ".join, pages))))
        component_by_doc = dict(collect_tuples(result.select("doc_id", "component_id")))
        assert all(
            component_by_doc[seed] == component_by_doc[50 + seed] for seed in range(50)
        )
    assert replicated_row_counts[3000] <= 2.2 * replicated_row_counts[1500]


def test_shuffles_only_ids_and_candidate_texts(spark, hot_keys, monkeypatch):
    captured_dfs = []
    original_narrowed = near_dedup.narrowed
    monkeypatch.setattr(
        near_dedup,
        "narrowed",
        lambda *args: captured_dfs.append(original_narrowed(*args)) or captured_dfs[-1],
    )
    texts = [" ".join(random_words(seed, 50)) for seed in range(40)]
    deduplicated = drop_near_duplicates(
        make_texts_df(spark, [*texts, f"{texts[7]} more"])
    )
    assert sorted(collect_tuples(captured_dfs[0].select("id"))) == [(7,), (40,)]
    assert (
        "Exchange hash"
        not in get_query_plan(captured_dfs[0]) + get_query_plan(deduplicated)
        and deduplicated.count() == 40
    )


def test_shared_element_counts_are_upper_bounds_across_partitions(spark):
    rows = [(1, 1, "abxy"), (2, 1, "abc"), (3, 3, "cd"), (4, 4, "dye"), (5, 5, "f")]
    rows += [(doc_id, 10, "g") for doc_id in range(10, 70)]
    texts = make_df(spark, "id long, component long, text string", rows).repartition(3)

    def extract_byte_elements(batch):
        data, offsets = get_byte_buffer(batch)
        return data.astype("int64"), offsets

    bounds = dict(
        shared_with_other_components(texts, extract_byte_elements, 0).collect()
    )
    assert [bounds.get(doc_id, 0) for doc_id in (1, 2, 3, 4, 5, 10)] == [
        1,
        1,
        2,
        2,
        0,
        1,
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(5, 150_000))
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        *[(3, "twice")] * 2,
        (4, "twice"),
        (4, "a b c d e f"),
    ]
    rows += [(None, "twice")] * 2
    documents = add_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, [*rows, (-5, None)]), "kept"
    )
    assert_same_rows(
        near_duplicates(documents),
        [
            (1, 149_996, 1, True),
            (2, 149_997, 1, False),
            (3, 1, 3, True),
            (4, 2, 4, True),
            (-5, 0, -5, True),
        ],
    )
    deduplicated = drop_near_duplicates(documents).collect()
    assert (
        conflicting_columns_preserved(deduplicated)
        and list(deduplicated[0].asDict()) == documents.columns
    )
    assert_same_rows(
        [row[:2] for row in deduplicated], [rows[0], rows[2], *rows[5:], (-5, None)]
    )
    assert near_duplicates(make_texts_df(spark, [])).collect() == []
