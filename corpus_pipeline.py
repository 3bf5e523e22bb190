"""Corpus pipeline: filter toxic text, deduplicate lines and documents, remove benchmark contamination, then tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
return their input columns. Empty input produces empty output, texts are never truncated, and nulls are preserved in
all columns other than ``doc_id`` and ``text``. Extra columns pass through unchanged regardless of their names, except
that the last stage overwrites its output columns: ``token_ids``, ``n_tokens`` and ``round_trip``.
"""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.llm.decontamination import drop_contaminated
from seriesmill.llm.line_dedup import drop_shared_lines
from seriesmill.llm.near_dedup import drop_near_duplicates
from seriesmill.llm.pieces import encode_pieces
from seriesmill.llm.queries import TOXIC_THRESHOLD, toxicity_chain
from seriesmill.llm.tables import PIECE_MODEL, read_corpus_table, get_tokenizer_path
from seriesmill.llm.toxicity import drop_toxic
from seriesmill.storage.files import write_records
from seriesmill.storage.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier chain trained on ``sf_dir``'s labels. Duplicate rows get the same result."""
    return drop_toxic(docs, toxicity_chain(spark, sf_dir), ["toxic"], TOXIC_THRESHOLD)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, and drop documents with no text left.

    The first occurrence is kept, so one full copy of a heavily duplicated document remains. ``n_chars`` is updated.
    """
    return drop_shared_lines(docs, min_documents=10, keep_first=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate cluster. Rows with blank text or no ID are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece token IDs, verified by a round-trip decode. Null text gives null IDs."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), verify=True).drop(
        "text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet and reading it back for the next stage.

    ``output_dir`` must be a new path; it defaults to one in the shared checkpoint directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_records(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
