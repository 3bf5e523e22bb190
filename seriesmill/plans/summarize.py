"""Summarization jobs that produce one outcome per posted or fetched document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from seriesmill import status
from seriesmill.models.base import TextModel
from seriesmill.operators.posted import read_json_documents
from seriesmill.operators.prompts import build_prompts, build_series_prompts
from seriesmill.operators.summaries import call_succeeded, generate_summaries
from seriesmill.storage.files import write_records, write_with_quarantine
from seriesmill.storage.tables import KeyedTable

_RESUMED_SUMMARY_SCHEMA = (
    "summary_id bigint, origin string, earlier_calls bigint, call_id bigint, summary string, "
    "status string, detail string"
)


def summarize_documents(
    requests: DataFrame, model: TextModel, folder: str
) -> DataFrame:
    """Summarize each posted document and write one outcome per request to ``folder/outcomes``.

    Summaries go to the ``verdict=accepted`` partition. Rejected requests and failed calls go to
    ``verdict=quarantined`` with their status and detail. Model responses are stored in ``folder/answers``.
    """
    outcomes = summary_outcomes(
        requests.dropDuplicates(["summary_id"]), model, f"{folder}/answers"
    )
    return write_with_quarantine(outcomes, status.is_ok(), f"{folder}/outcomes")


def summary_outcomes(
    requests: DataFrame, model: TextModel, answers_folder: str
) -> DataFrame:
    """Validate, route and summarize already deduplicated requests. Rejected requests skip the model call."""
    prompts = build_prompts(read_json_documents(requests, series_json=False))
    outcomes = generate_summaries(prompts, "summary_id", model, answers_folder)
    return outcomes.withColumn("ref_code", status.response_code(col("status")))


def summarize_series(
    documents: DataFrame, model: TextModel, folder: str, key: str = "document_id"
) -> DataFrame:
    """Summarize already parsed series documents and write one outcome per document to ``folder/outcomes``."""
    prompts = build_series_prompts(documents).select(
        *dict.fromkeys([key, "series_id"]), "status", "detail", "prompt"
    )
    outcomes = generate_summaries(prompts, key, model, f"{folder}/answers")
    return write_records(
        outcomes.drop("prompt").withColumn("model_name", lit(model.name)),
        f"{folder}/outcomes",
    )


def resume_summaries(
    requests: DataFrame, calls: DataFrame, model: TextModel, folder: str
) -> DataFrame:
    """Upsert one summary per valid request into ``folder/summaries`` and return the table.

    Successful calls are never repeated. Requests with a stored summary are skipped. For the rest, the first success
    in the recorded ``calls`` is ``reused``; only if there is none is the model called (``retried`` or ``new``).
    """
    table = KeyedTable(
        requests.sparkSession,
        f"{folder}/summaries",
        _RESUMED_SUMMARY_SCHEMA,
        ["summary_id"],
    )
    completed = table.read().where(status.is_ok())
    pending = requests.dropDuplicates(["summary_id"]).join(
        completed, "summary_id", "left_anti"
    )
    successful_call = when(
        call_succeeded(), struct("finished_at", "call_id", "reply_text")
    )
    call_history = calls.groupBy("summary_id").agg(
        count("*").alias("earlier_calls"), F.min(successful_call).alias("paid")
    )
    has_successful_call = col("paid").isNotNull()
    prompts = (
        build_prompts(read_json_documents(pending, series_json=False))
        .where(status.is_ok())
        .join(call_history, "summary_id", "left")
        .select(
            "summary_id",
            when(has_successful_call, "reused")
            .when(col("earlier_calls") > 0, "retried")
            .otherwise("new")
            .alias("origin"),
            zeroifnull("earlier_calls").alias("earlier_calls"),
            "paid.call_id",
            col("paid.reply_text").alias("summary"),
            "status",
            when(~has_successful_call, col("prompt")).alias("prompt"),
        )
    )
    table.commit(generate_summaries(prompts, "summary_id", model, f"{folder}/answers"))
    return table.read()
