"""Tests for chat formatting and lossless round-trip parsing. All conversations are synthetic."""

import hashlib
import random

import pytest

from seriesmill.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    parse_conversations,
)
from seriesmill.llm.tables import SCHEMAS
from tests.llm.support import conflicting_columns_preserved, add_conflicting_columns
from tests.support import assert_same_rows, index_by_key, make_df, collect_tuples

CONVERSATION_SCHEMA = SCHEMAS["conversations"]


def test_formats_text_and_loss_spans(spark):
    turns_df = make_df(
        spark,
        CONVERSATION_SCHEMA,
        [(1, 1, "assistant", "Gern 😀"), (1, 0, "user", r"Grüß \ </turn>")],
    )
    row = format_conversations(turns_df).first()
    assert (
        row.text
        == "<turn>user\nGrüß \\\\ <\\/turn></turn>\n<turn>assistant\nGern 😀</turn>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["Gern 😀"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>", ("<|endoftext|>",))],
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, setting, template):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    control_strings = template.start, template.end, *template.reserved
    fragments = [
        *control_strings,
        "\\",
        "\n",
        "<",
        "<\\",
        "/turn>",
        "$0",
        "é",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(9)
        ]
        for conv_id in range(60)
    }
    rows = [
        (conv_id, turn, *content)
        for conv_id, turns in conversations.items()
        for turn, content in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_df(spark, CONVERSATION_SCHEMA, rng.sample(rows, len(rows))), template
    )
    results = index_by_key(parse_conversations(formatted_df, template), "conv_id")

    assert {
        conv_id: collect_tuples(row.turns) for conv_id, row in results.items()
    } == conversations
    for conv_id, row in results.items():
        assert (
            row.text.count(template.start)
            == row.text.count(template.end)
            == row.n_turns
            == 9
        )
        assert not any(reserved in row.text for reserved in template.reserved)
        loss_texts = [
            template.unescape(row.text[span.start : span.end])
            for span in row.loss_spans
        ]
        assert loss_texts == [
            text for role, text in conversations[conv_id] if role == "assistant"
        ]


def test_splits_long_conversation_into_parts_losslessly(spark):
    rows = [(None, turn, "assistant", f"é{turn}") for turn in [*range(-20, 75), None]]
    turns_df = make_df(
        spark,
        CONVERSATION_SCHEMA,
        [*rows, (1, 10**15, "user", "a"), (1, 0, "user", "b")],
    )
    unsplit_df = format_conversations(turns_df)
    parts_df = format_conversations(turns_df, max_turns=10)

    part_rows = parts_df.where("conv_id IS NULL").orderBy("part").collect()
    assert (
        max(row.n_turns for row in part_rows) <= 10
        and parts_df.where("conv_id = 1").count() == 1
    )
    assert "".join(row.text for row in part_rows) == (
        text := unsplit_df.where("conv_id IS NULL").first().text
    )
    turns_text = "".join(f"assistant\n{row[3]}\n" for row in rows)
    loss_text = "".join(row[3] for row in rows)
    turns_hash, loss_hash = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (turns_text, loss_text)
    )
    digest_df = digest_conversations(parts_df).where("conv_id IS NULL")
    assert collect_tuples(digest_df) == [
        (None, 96, turns_hash, len(loss_text), loss_hash, len(text))
    ]


@pytest.mark.parametrize(
    "numbers", [[*range(499), 10**9], [7] * 500], ids=["one far off", "all equal"]
)
@pytest.mark.parametrize(
    "limit", [{"max_turns": 50}, {"max_bytes": 50 * len("user00")}]
)
def test_parts_are_balanced_with_skewed_turn_numbers(spark, hot_keys, numbers, limit):
    turns_df = make_df(
        spark,
        CONVERSATION_SCHEMA,
        [(1, turn, "user", f"{index % 3:02}") for index, turn in enumerate(numbers)],
    )
    parts_df = format_conversations(turns_df, **limit)
    assert_same_rows(
        parts_df.select("part", "n_turns"), [(part, 50) for part in range(10)]
    )
    assert collect_tuples(digest_conversations(parts_df)) == collect_tuples(
        digest_conversations(format_conversations(turns_df))
    )


def test_reports_malformed_text_without_failing(spark):
    valid_text = "<turn>user\nhi</turn>\n"
    empty_hash = hashlib.sha256().hexdigest()
    rows = [(1, 0, None, None), (2, 0, "plain", [None]), *[(3, 0, valid_text, [])] * 2]
    formatted_df = make_df(
        spark,
        "conv_id long, part long, text string, loss_spans array<struct<start int, end int>>",
        rows,
    )
    formatted_df = add_conflicting_columns(formatted_df, "turns", "n_turns")

    parsed_rows = parse_conversations(formatted_df).collect()
    assert conflicting_columns_preserved(parsed_rows) and [
        row.turns for row in parsed_rows
    ] == [[], None, *[[("user", "hi")]] * 2]
    repeated_turn_hash = hashlib.sha256(b"user\nhi\n" * 2).hexdigest()
    expected = [(1, 0, empty_hash, 0, empty_hash, 0), (2, None, None, 0, empty_hash, 5)]
    assert_same_rows(
        digest_conversations(formatted_df),
        [*expected, (3, 2, repeated_turn_hash, 0, empty_hash, 2 * len(valid_text))],
    )
    assert parse_conversations(formatted_df.limit(0)).collect() == []


def test_handles_edge_cases(spark):
    long_text = "</turn>\\" * 400_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, None, None)] * 2,
    ]
    rows.append((2, 0, "user", long_text))
    turns_df = add_conflicting_columns(
        make_df(spark, CONVERSATION_SCHEMA, rows), "part", "n_turns"
    )
    parsed_df = parse_conversations(format_conversations(turns_df)).select(
        "conv_id", "turns.role", "turns.text"
    )
    assert_same_rows(
        parsed_df,
        [
            (1, ["user", "user", "", "", "user"], ["a", "b", "", "", "last"]),
            (2, ["user"], [long_text]),
        ],
    )
    assert digest_conversations(format_conversations(turns_df.limit(0))).collect() == []


@pytest.mark.parametrize(
    "markers", [("###", "</turn>"), ("<", "</turn>"), ("<a\\>", "</a>"), ("<a", "<a>")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*markers)
