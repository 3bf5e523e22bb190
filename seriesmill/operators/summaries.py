"""Run a text model over a DataFrame of prompts and validate model responses."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    exists,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from seriesmill import status
from seriesmill.functions.numbers import finite
from seriesmill.functions.text import non_empty, redacted
from seriesmill.limits import SUMMARY_ROWS
from seriesmill.models.base import TextModel
from seriesmill.operators.documents import first_observations
from seriesmill.skew.dividing import split_into_batches
from seriesmill.skew.joins import skew_join, narrowed
from seriesmill.storage.scratch import checkpoint_with_metrics
from seriesmill.storage.tables import KeyedTable

EMPTY_RESPONSE = "Empty response"

# A valid summary must exceed this length and contain its series ID or one of the topic words.
MIN_SUMMARY_LENGTH = 50
TOPIC_WORDS = ("economic", "data")

_CALLS_PER_TASK = 10_000
_RESPONSE_SCHEMA = "prompt_hash string, reply_text string, error_text string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {"prompt_hash": pa.string(), "reply_text": pa.string(), "error_text": pa.string()}
)

# Match integers too and filter them out later, so matching stays linear on long runs of digits.
_NUMBER_PATTERN = r"-?\d[\d,]*+(?:\.\d++)?"
_ROUNDING_TOLERANCE = 0.50001


def call_succeeded() -> Column:
    """Return whether a model call produced non-empty text without an error. Whitespace counts as text."""
    return col("error_text").isNull() & non_empty(col("reply_text")).isNotNull()


def classify_model_failures(calls: DataFrame) -> DataFrame:
    """Add ``status``, ``ref_code``, ``summary`` and ``detail`` to rows with ``reply_text`` and ``error_text``."""
    error = col("error_text")
    # Error messages containing these substrings are treated as authentication failures.
    is_auth_error = (
        upper(error).contains("API_KEY")
        | error.contains("API key")
        | lower(error).contains("invalid")
    )
    failure_status = when(is_auth_error, status.MODEL_AUTH_ERROR).otherwise(
        status.MODEL_ERROR
    )
    return calls.withColumn(
        "status", when(call_succeeded(), status.OK).otherwise(failure_status)
    ).withColumns(
        {
            "ref_code": status.response_code(col("status")),
            "summary": when(status.is_ok(), col("reply_text")),
            "detail": when(~status.is_ok(), coalesce(error, lit(EMPTY_RESPONSE))),
        }
    )


def generate_summaries(
    prompts: DataFrame, key: str, model: TextModel, folder: str
) -> DataFrame:
    """Add the model's ``summary``, ``status`` and ``detail`` to each row of ``prompts``, identified by ``key``.

    The model is called eagerly, once per distinct prompt with no successful cached response. Responses are cached
    in ``folder`` and the result reads from there, so evaluating it makes no calls and a rerun retries only failed
    calls. Rows with a null prompt skip the model and keep their existing status and detail.
    """
    cache = KeyedTable(
        prompts.sparkSession,
        folder,
        f"model_name string, {_RESPONSE_SCHEMA}",
        ["model_name", "prompt_hash"],
    )
    hashed_prompts, metrics = checkpoint_with_metrics(
        prompts.withColumn("prompt_hash", sha2("prompt", 256)), rows=count("*")
    )
    cache_existed = not cache.is_new()

    def read_cached_responses() -> DataFrame:
        cached = cache.read().where(col("model_name") == model.name)
        return (
            narrowed(cached, hashed_prompts.select("prompt_hash"))
            if cache_existed
            else cached
        )

    pending_prompts = (
        hashed_prompts.where(col("prompt").isNotNull())
        .select("prompt_hash", "prompt")
        .dropDuplicates(["prompt_hash"])
        .join(
            read_cached_responses().where(call_succeeded()), "prompt_hash", "left_anti"
        )
    )
    # By default, Spark sizes partitions by bytes, which would leave cores idle while one task makes slow calls.
    num_partitions = model.tasks or max(
        prompts.sparkSession.sparkContext.defaultParallelism,
        metrics["rows"] // _CALLS_PER_TASK,
    )
    for batch in split_into_batches(pending_prompts, "prompt_hash", model.instalments):
        responses = batch.repartition(num_partitions, "prompt_hash").mapInArrow(
            partial(_call_model_on_batches, model), _RESPONSE_SCHEMA
        )
        cache.commit(
            responses.withColumns(
                {"model_name": lit(model.name), "error_text": redacted("error_text")}
            )
        )

    outcome_columns = ("status", "summary", "detail")
    classified = classify_model_failures(read_cached_responses())
    response_lookup = classified.select(
        "prompt_hash", struct(*outcome_columns).alias("answer")
    )
    joined = skew_join(
        hashed_prompts, response_lookup, "prompt_hash", [key], row_count=metrics["rows"]
    )
    fallbacks = {
        name: col(name) if name in prompts.columns else lit(None)
        for name in outcome_columns
    }
    merged_columns = {
        name: coalesce(col("answer")[name], fallbacks[name]) for name in outcome_columns
    }
    return joined.withColumns(merged_columns).drop("prompt_hash", "answer")


def last_call_summaries(subjects: DataFrame, calls: DataFrame, key: str) -> DataFrame:
    """Add the ``summary`` from each subject's latest call and a ``status`` of ok, failed or unanswered."""
    call = struct(
        "finished_at",
        "call_id",
        when(call_succeeded(), col("reply_text")).alias("summary"),
    )
    latest_calls = (
        calls.where(col(key).isNotNull()).groupBy(key).agg(F.max(call).alias("call"))
    )
    summary = col("call.summary")
    outcome = (
        when(summary.isNotNull(), status.OK)
        .when(col("call").isNotNull(), status.FAILED)
        .otherwise(status.UNANSWERED)
    )
    return (
        subjects.join(latest_calls, key, "left")
        .withColumns({"status": outcome, "summary": summary})
        .drop("call")
    )


def check_summaries(documents: DataFrame, calls: DataFrame) -> DataFrame:
    """Validate each successful document summary for length, topic, and figures not supported by the prompt.

    A figure is a number with decimal places. It is supported if a value in the prompt rounds to it.
    """
    prompt_values = array_compact(
        transform(first_observations(SUMMARY_ROWS)["value"], finite)
    )
    document_values = documents.select(
        "document_id", "series_id", prompt_values.alias("shown")
    )
    successful_calls = calls.where(call_succeeded() & col("document_id").isNotNull())
    response = col("reply_text")
    figures = col("figures")

    def is_unsupported(figure: Column) -> Column:
        quoted_value = translate(figure, ",", "").try_cast("double")
        tolerance = _ROUNDING_TOLERANCE * F.pow(
            lit(10.0), -length(substring_index(figure, ".", -1))
        )
        return ~exists("shown", lambda value: F.abs(quoted_value - value) <= tolerance)

    numbers = regexp_extract_all(response, lit(_NUMBER_PATTERN), 0)
    topics = array(lower("series_id"), *map(lit, TOPIC_WORDS))
    return (
        skew_join(
            successful_calls, document_values, "document_id", ["call_id"], "inner"
        )
        .withColumn("figures", F.filter(numbers, lambda number: number.contains(".")))
        .select(
            "call_id",
            "document_id",
            (length(response) > MIN_SUMMARY_LENGTH).alias("long_enough"),
            exists(topics, lambda topic: lower(response).contains(topic)).alias(
                "on_topic"
            ),
            size(figures).alias("figures"),
            size(F.filter(figures, is_unsupported)).alias("unsupported"),
        )
        .withColumn(
            "passed", col("long_enough") & col("on_topic") & (col("unsupported") == 0)
        )
    )


def _call_model_on_batches(
    model: TextModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    complete = None
    with ThreadPoolExecutor(model.concurrency) as pool:
        map_fn = pool.map if model.concurrency > 1 else map
        for batch in batches:
            complete = complete or model.connect()
            responses = map_fn(partial(_call_model_on_row, complete), batch.to_pylist())
            yield pa.RecordBatch.from_pylist(list(responses), _RESPONSE_ARROW_SCHEMA)


def _call_model_on_row(complete: Callable[[str], str | None], row: dict) -> dict:
    """Return the row with its response or error. Text is encoded here so a lone surrogate can't fail the task."""
    try:
        response = complete(row["prompt"])
        if response is not None and not isinstance(response, str):
            raise TypeError(f"The model returned {type(response).__name__}, not text")
        return row | {"reply_text": response and response.encode(errors="replace")}
    except Exception as error:
        return row | {
            "error_text": (str(error) or type(error).__name__).encode(errors="replace")
        }
