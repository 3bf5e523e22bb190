"""Test the corpus pipeline on a small synthetic corpus with one case per stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seriesmill.llm.pieces import decode_pieces
from seriesmill.llm.tables import PIECE_MODEL, SCHEMAS, get_tokenizer_path
from tests.llm.support import (
    conflicting_columns_preserved,
    random_words,
    add_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, make_df, collect_tuples

QUESTION = "which of the seven mills on the river grinds the finest flour"


def make_line(seed: int, n_words: int = 40) -> str:
    return " ".join(random_words(seed, n_words))


def make_document(doc_id, text):
    return doc_id, text, "en", None, None if text is None else len(text)


TEXTS = {
    **{doc_id: f"{make_line(doc_id)}\nAccept cookies" for doc_id in range(40)},
    **{
        doc_id: f"{make_line(doc_id)} snorp\nAccept cookies" for doc_id in range(40, 61)
    },
    70: make_line(70),
    71: f"{make_line(70)} more",
    72: f"{make_line(72)} {QUESTION.title()}?",
    **dict.fromkeys(range(80, 95), make_line(80)),
    99: None,
}


def write_corpus(folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            make_arrow_table(SCHEMAS[name], tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[make_document(*entry) for entry in TEXTS.items()],
        labels=[(doc_id, 1, int(doc_id >= 40)) for doc_id in range(60)],
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_removes_only_expected_documents(spark, corpus, out):
    encoded = corpus_pipeline.run(spark, corpus, out)

    remaining_ids, removed_by_stage = set(TEXTS), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pq.read_table(f"{out}/{name}")
        assert (
            stage_output.schema.types
            == make_arrow_table(SCHEMAS["documents"], []).schema.types
        )
        assert all(
            row == make_document(*row[:2]) for row in collect_tuples(stage_output)
        )
        removed_by_stage.append(
            remaining_ids - (remaining_ids := set(stage_output["doc_id"].to_pylist()))
        )
    assert removed_by_stage == [set(range(40, 61)), set(range(81, 95)), {71}, {72}]
    expected = {
        doc_id: make_line(doc_id) if 0 < doc_id < 40 else TEXTS[doc_id]
        for doc_id in remaining_ids
    }
    assert (
        dict(
            collect_tuples(
                decode_pieces(encoded, get_tokenizer_path(PIECE_MODEL)).select(
                    "doc_id", "text"
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_clean_edge_case_rows_pass_every_stage(spark, corpus, name, stage):
    rows = [
        (None,) * 5,
        make_document(1, None),
        make_document(2, ""),
        make_document(3, make_line(3, 100_000)),
        *[make_document(4, make_line(4))] * 2,
    ]
    output_columns = "p_toxic", "n_dropped", "kept", "n_hit", "n_tokens"
    documents = add_conflicting_columns(
        make_df(spark, SCHEMAS["documents"], rows), *output_columns
    )
    result = stage(spark, documents, corpus).collect()

    assert conflicting_columns_preserved(result)
    if name == "sentencepiece":
        assert [row.round_trip for row in result] == [True] * 6
        assert all(
            row.n_tokens == len(row.token_ids or []) and row.n_hit == "mine"
            for row in result
        )
    else:
        assert_same_rows(
            result, documents.distinct() if name == "near_dedup" else documents
        )


def test_empty_tables_produce_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
