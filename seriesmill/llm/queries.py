"""Corpus operators exposed as ``(spark, data_dir)`` queries over a directory of ``NAME.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
)

from seriesmill.llm.decontamination import find_contamination
from seriesmill.llm.embedding_dedup import embedding_duplicates
from seriesmill.llm.filter_audit import (
    DuplicateFilter,
    audit_filters,
    store_failing_ids,
)
from seriesmill.llm.language import identify_languages, train_language_models
from seriesmill.llm.licenses import scan_licenses
from seriesmill.llm.line_dedup import dedup_lines
from seriesmill.llm.near_dedup import near_duplicates
from seriesmill.llm.pieces import encode_pieces
from seriesmill.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_corpus_table,
    get_tokenizer_path,
)
from seriesmill.llm.token_counts import count_tokens
from seriesmill.llm.token_files import read_token_files, write_token_files
from seriesmill.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from seriesmill.storage.scratch import new_scratch_path

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 2
TOXIC_KINDS = 3
TOXIC_THRESHOLD = 0.5


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents (``held_out``) is excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    return identify_languages(
        documents, train_language_models(documents.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether the token IDs decode to the original text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(
        documents, get_tokenizer_path(PIECE_MODEL, tokenizer_dir), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their match positions."""
    licenses = array_sort(array_distinct("license_matches.license"))
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        (size(licenses) > 0).alias("has_license"),
        licenses.alias("licenses"),
        "license_matches",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits in a 2,048-token context window."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        documents, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), CONTEXT_TOKENS
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents. Return per-document line counts and a hash of the remaining text."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, data_dir, "documents"), min_documents=10
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine threshold of 0.98."""
    return embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark: matched word count, items and spans."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents and return the probability from each classifier in the chain."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_chain(spark, data_dir)
    )
    subtype_cols = (f"p_toxic_{subtype + 1}" for subtype in range(TOXIC_KINDS))
    return scored.select(
        "doc_id",
        (col("p_toxic") > TOXIC_THRESHOLD).alias("toxic"),
        "p_toxic",
        *subtype_cols,
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain: three subtypes inferred from the texts labelled toxic, then overall toxicity."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_chain(documents, labels, ["toxic"], kinds=TOXIC_KINDS)


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back, returning each document's offset, token count and token ID checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        documents,
        output_dir,
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the length, repetition, uppercase, markup and duplicate filters by language and filter order."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    n_words, n_distinct = (
        size(array_col).cast("long") for array_col in (words, array_distinct(words))
    )
    filters = {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 3 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }
    failing_ids = store_failing_ids(
        documents, filters, new_scratch_path(spark, "failing")
    )
    label_subsets = {
        "good": labels.where(col("quality") == 1),
        "toxic": labels.where(col("toxic") == 1),
    }
    return audit_filters(
        documents, failing_ids, label_subsets, part="lang", separator=""
    )
