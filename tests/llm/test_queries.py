"""Test the corpus queries on the sample tables."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seriesmill.llm import queries, statements
from seriesmill.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_corpus_table,
    get_tokenizer_path,
)
from seriesmill.llm.toxicity import score_toxicity, train_chain
from tests.llm import test_licenses as licenses
from tests.llm.test_decontamination import brute_force
from tests.llm.test_token_files import expected_rows
from tests.llm.test_toxicity import dense_chain_probabilities, without_earlier_links
from tests.support import assert_same_rows, index_by_key, collect_tuples


@pytest.fixture(scope="module")
def documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def texts(documents):
    return dict(collect_tuples(documents.select(["doc_id", "text"])))


@pytest.mark.parametrize(
    "name", ["repeated_lines", "near_duplicate_documents", "filter_interactions"]
)
def test_query_matches_reference_sql(spark, sample_dir, documents, name):
    connection = duckdb.connect().register("documents", documents)
    connection.register("labels", pq.read_table(f"{sample_dir}/labels.parquet"))
    expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_contamination_matches_reference_sql(spark, sample_dir, documents):
    connection = duckdb.connect().register("documents", documents)
    connection.register("benchmark", pq.read_table(f"{sample_dir}/benchmark.parquet"))
    expected = connection.sql(statements.BENCHMARK_CONTAMINATION).to_arrow_table()
    actual = queries.benchmark_contamination(spark, sample_dir).drop("spans").toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_contamination_matches_brute_force(spark, sample_dir, texts):
    items = collect_tuples(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    results = index_by_key(queries.benchmark_contamination(spark, sample_dir), "doc_id")
    assert results.keys() == texts.keys() and any(
        row.contaminated for row in results.values()
    )
    for row in sorted(results.values(), key=lambda row: not row.contaminated)[:60]:
        n_words, n_hit, item_ids = brute_force(texts[row.doc_id], items, 10)
        assert (row.n_words, row.n_hit, row.n_items) == (n_words, n_hit, len(item_ids))


def test_language_detection_accuracy_on_held_out_documents(
    spark, sample_dir, documents
):
    results = index_by_key(queries.document_languages(spark, sample_dir), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    labels = collect_tuples(documents.select(["doc_id", "lang"]))
    assert (
        np.mean(
            [
                results[doc_id].lang_pred == lang
                for doc_id, lang in labels
                if results[doc_id].held_out
            ]
        )
        >= 0.98
    )


def test_token_ids_and_counts(spark, sample_dir, texts):
    piece_processor = SentencePieceProcessor(get_tokenizer_path(PIECE_MODEL))
    word_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    encoded = (
        queries.encoded_documents(spark, sample_dir)
        .where("round_trip")
        .select("doc_id", "token_ids")
    )
    assert dict(collect_tuples(encoded)) == dict(
        zip(texts, piece_processor.encode(list(texts.values())))
    )
    counts = map(
        len, word_tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    assert_same_rows(
        queries.document_token_counts(spark, sample_dir).select(
            "doc_id", "n_bytes", "n_tokens", "over_limit"
        ),
        [
            (doc_id, len(text.encode()), count, count > 2048)
            for (doc_id, text), count in zip(texts.items(), counts)
        ],
    )


def test_stored_token_ids(spark, sample_dir, texts):
    expected = expected_rows(get_tokenizer_path(BYTE_TOKENIZER), texts.items())
    checksums = [
        (*index_fields, zlib.crc32(np.array(ids, "<u4")))
        for *index_fields, ids in expected
    ]
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), checksums)


def test_licenses(spark, sample_dir, texts):
    results = index_by_key(queries.document_licenses(spark, sample_dir), "doc_id")
    for name, phrase in {
        "MIT": "under the MIT License",
        "GPL-3.0": "GNU General Public License, version 3",
    }.items():
        expected_ids = {doc_id for doc_id, text in texts.items() if phrase in text}
        assert expected_ids and expected_ids == {
            doc_id for doc_id, row in results.items() if name in row.licenses
        }
    assert [results[doc_id].licenses for doc_id in texts] == list(
        licenses.brute_force(texts.values())
    )


def test_toxicity_scores_use_classifier_chain(spark, sample_dir, texts):
    results = index_by_key(queries.document_toxicity(spark, sample_dir), "doc_id")
    chain = queries.toxicity_chain(spark, sample_dir)
    actual = np.array(
        [[results[doc_id][f"p_{name}"] for name in chain.links] for doc_id in texts]
    )
    assert results.keys() == texts.keys()
    assert actual == pytest.approx(
        dense_chain_probabilities(chain, texts.values()), abs=1e-4
    )
    assert (
        np.abs(actual - without_earlier_links(chain).predict(pa.array(texts.values())))[
            :, -1
        ].max()
        > 0.2
    )


def test_toxicity_on_held_out_labels(spark, sample_dir):
    documents, labels = (
        read_corpus_table(spark, f"{sample_dir}/../sf0.1", name)
        for name in ("documents", "labels")
    )
    chain = train_chain(
        documents, labels.where("doc_id % 4 > 0"), ["toxic"], kinds=queries.TOXIC_KINDS
    )
    held_out = score_toxicity(
        documents.join(labels.where("doc_id % 4 = 0"), "doc_id"), chain
    )
    y_true, y_pred = np.array(
        collect_tuples(held_out.selectExpr("toxic = 1", "p_toxic > 0.5"))
    ).T
    assert y_pred[y_true].mean() >= 0.9 and y_pred[~y_true].mean() <= 0.003
