"""End-to-end report pipelines: a report or error per requested series ID, and a persisted report per series."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, lit, md5, struct, to_json, when

from seriesmill import status
from seriesmill.analytics.recent import summarize_documents
from seriesmill.functions.ids import normalized_id
from seriesmill.limits import SUMMARY_ROWS
from seriesmill.models.base import TextModel
from seriesmill.operators.documents import (
    attach_metadata,
    first_observations,
    nest_observations,
)
from seriesmill.operators.observations import current_rows, top_observations
from seriesmill.operators.prompts import series_prompt
from seriesmill.operators.reports import (
    card_columns,
    preview_note,
    preview_text,
    nullify_failed_report_data,
)
from seriesmill.operators.requests import (
    get_accepted_series,
    request_outcomes,
    select_series,
    validate_requests,
)
from seriesmill.operators.summaries import generate_summaries
from seriesmill.plans.fetch import Source, fetch_results
from seriesmill.plans.refresh import (
    catalog_table,
    history_table,
    plan_history_merge,
    refresh_store,
)
from seriesmill.schemas import OBSERVATION_LIST_TYPE, SERIES_INFO_TYPE
from seriesmill.skew.dividing import ensure_scan_parallelism, choose_partition_count
from seriesmill.skew.joins import estimate_broadcast_bytes, semi_join, narrowed
from seriesmill.skew.portions import KeyPartitioner
from seriesmill.sources.stored import StoredSource
from seriesmill.storage.files import write_records
from seriesmill.storage.scratch import checkpointed, checkpoint_with_metrics
from seriesmill.storage.tables import AppendTable, KeyedTable

_STORED_REPORT_SCHEMA = (
    "series_id string, status string, detail string, heading string, shown_id string, units string, frequency string, "
    "seasonal_adjustment string, observation_count bigint, preview string, note string, summary string, prompt string, "
    f"basis struct<series_info: {SERIES_INFO_TYPE}, window: {OBSERVATION_LIST_TYPE}>"
)
_FINISHED_RUN_SCHEMA = (
    "model_name string, catalog_commits bigint, history_commits bigint"
)


def series_reports(
    requests: DataFrame,
    source: Source,
    folder: str,
    model: TextModel | None = None,
    keep_partial: bool = False,
) -> DataFrame:
    """Write one row per request to ``folder/reports``: header card, preview and summary, or error status and detail.

    IDs are normalized before validation, and each series is fetched and summarized once. Without a
    ``model``, the summary is a factual paragraph computed from the data. If summarization fails, the data
    columns are also set to null unless ``keep_partial`` is set.
    """
    normalized = requests.withColumn("series_id", normalized_id(col("series_id")))
    validated, request_metrics = checkpoint_with_metrics(
        validate_requests(normalized), row_count=count("*")
    )
    results = fetch_results(
        get_accepted_series(validated.where(status.is_ok())),
        source,
        f"{folder}/replies",
    )
    # Spark sizes partitions by bytes and would otherwise format thousands of documents in a single task.
    results = results.repartition(
        choose_partition_count(requests.sparkSession, request_metrics["row_count"]),
        "series_id",
    )
    data_columns = _report_data_columns()
    formatted = results.withColumns(
        {name: when(status.is_ok(), column) for name, column in data_columns.items()}
    )
    summarized = (
        _with_model_summary(formatted, model, f"{folder}/answers")
        if model
        else _with_narrative(formatted)
    )

    report_columns = ("status", "ref_code", "detail", *data_columns, "summary")
    per_series = nullify_failed_report_data(
        summarized, list(data_columns), keep_partial
    ).select("series_id", *report_columns)
    per_series, report_metrics = checkpoint_with_metrics(
        per_series, table_bytes=estimate_broadcast_bytes(per_series.columns)
    )
    reports = request_outcomes(
        ensure_scan_parallelism(validated, "request_id"),
        per_series,
        **request_metrics,
        **report_metrics,
    )
    return write_records(
        reports.select(
            "request_id", col("requested_id").alias("series_id"), *report_columns
        ),
        f"{folder}/reports",
    )


def reports_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the report table that :func:`refresh_reports` maintains in ``folder``; ``basis`` holds summary inputs."""
    return KeyedTable(spark, f"{folder}/reports", _STORED_REPORT_SCHEMA, ["series_id"])


def refresh_reports(
    source: StoredSource, payloads: DataFrame, folder: str, model: TextModel
) -> DataFrame:
    """Merge ``source`` and ``payloads`` into the store in ``folder`` and incrementally refresh the series reports.

    The first run publishes the reports for ``source`` before refreshing. Later runs rebuild only the reports for
    series returned by :func:`find_stale_series`. The model is called only for prompts it has not answered: new series,
    series whose metadata or summarized observations changed, and series whose summary failed. A failed summary nulls
    out only that report's data. Returns all reports with ``action`` set to ``new``, ``rewritten`` or ``reused``.
    """
    spark = payloads.sparkSession
    table = reports_table(spark, folder)
    catalog = catalog_table(spark, folder)
    history = history_table(spark, folder)
    merge_plan = plan_history_merge(source.history, payloads, folder)
    if table.is_new():
        initial_rows = _select_report_rows(
            source.history, merge_plan.portions.for_part(source.history)
        )
        table.commit(
            _build_reports(source.catalog, initial_rows, table.read(), folder, model)
        )
    # The first merge writes the whole table, so collect its metrics during the write to avoid extra scans.
    is_first_merge = history.is_new()
    write_metrics = Observation()
    if is_first_merge:
        merge_plan = merge_plan._replace(
            rows=merge_plan.rows.observe(write_metrics, *merge_plan.portions.measures())
        )
    refresh_store(source, payloads, folder, merge_plan)
    partitioner = (
        merge_plan.portions.for_reduced(spark, **write_metrics.get)
        if is_first_merge
        else None
    )

    stale_series = checkpointed(find_stale_series(spark, folder, model.name))
    existing_reports = table.read()
    current = _select_stale_report_rows(history, stale_series, partitioner)
    rebuilt = _publish_changed_reports(
        stale_series,
        current,
        narrowed(existing_reports, stale_series.select("series_id")),
        folder,
        model,
    )
    runs = _finished_runs_table(spark, folder)
    run = (model.name, catalog.next_number(), history.next_number())
    runs.commit(
        spark.range(1, numPartitions=1).withColumns(
            dict(zip(runs.schema.names, map(lit, run)))
        )
    )
    return rebuilt.unionByName(
        existing_reports.join(stale_series, "series_id", "left_anti").withColumn(
            "action", lit("reused")
        )
    )


def find_stale_series(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    """Return catalog rows for series that were written to since the last completed run or whose summary failed.

    A run is recorded only after its reports are committed, so changes merged by an interrupted run are still
    detected. If the model differs from the last run's, every series is stale.
    """
    catalog = catalog_table(spark, folder)
    last_run = (
        _finished_runs_table(spark, folder)
        .read()
        .orderBy(desc("history_commits"))
        .first()
    )
    if last_run is None or last_run.model_name != model_name:
        return catalog.read()
    catalog_updates = catalog.written_since(last_run.catalog_commits).select(
        "series_id"
    )
    history_updates = (
        history_table(spark, folder)
        .written_since(last_run.history_commits)
        .select("series_id")
    )
    failed = (
        reports_table(spark, folder).read().where(~status.is_ok()).select("series_id")
    )
    return semi_join(
        catalog.read(),
        checkpointed(catalog_updates.union(history_updates).union(failed).distinct()),
    )


def _finished_runs_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/runs", _FINISHED_RUN_SCHEMA)


def _select_report_rows(history: DataFrame, partitioner: KeyPartitioner) -> DataFrame:
    """Return a superset of the current rows that reports need, deduplicated in the tasks that build the reports."""

    def select_latest_observations(df: DataFrame) -> DataFrame:
        return top_observations(current_rows(df, divide=False)).withColumnRenamed(
            "date", "date_raw"
        )

    records = history.select(
        "record_id", "series_id", "date_raw", "value_raw", "fetched_at"
    )
    return current_rows(
        partitioner.gather(records, select_latest_observations), divide=False
    )


def _select_stale_report_rows(
    history: KeyedTable, stale_series: DataFrame, partitioner: KeyPartitioner | None
) -> DataFrame:
    """Like :func:`_select_report_rows`, but for ``stale_series`` in the history table, whose rows are all current."""
    partitioner = partitioner or KeyPartitioner.of(
        narrowed(history.written_since(0), stale_series.select("series_id")),
        "series_id",
    )
    current = select_series(history.read(), stale_series).select(
        "series_id", col("date_raw").alias("date"), "value"
    )
    return partitioner.gather(current, top_observations)


def _publish_changed_reports(
    catalog: DataFrame,
    current: DataFrame,
    existing_reports: DataFrame,
    folder: str,
    model: TextModel,
) -> DataFrame:
    """Build reports for the series in ``catalog`` and commit those that differ from ``existing_reports``."""
    table = reports_table(catalog.sparkSession, folder)
    reports = checkpointed(
        _build_reports(catalog, current, existing_reports, folder, model)
    )
    table.commit(
        reports.where(
            ~_hash_columns(table.schema.names).eqNullSafe(col("published_digest"))
        )
    )
    return reports.select(*table.schema.names, "action")


def _build_reports(
    catalog: DataFrame,
    current: DataFrame,
    existing_reports: DataFrame,
    folder: str,
    model: TextModel,
) -> DataFrame:
    """Build a report for each series in ``catalog``, with its ``action`` and the hash of its existing report."""
    latest = top_observations(current.select("series_id", "date", "value"))
    documents = attach_metadata(catalog, nest_observations(latest))
    published = col("published")
    data_columns = _report_data_columns()
    comparison_struct = struct(
        "basis", "prompt", _hash_columns(existing_reports.columns).alias("digest")
    )
    basis = struct("series_info", first_observations(SUMMARY_ROWS).alias("window"))
    is_unchanged = basis == published["basis"]
    prompts = documents.join(
        existing_reports.select("series_id", comparison_struct.alias("published")),
        "series_id",
        "left",
    ).select(
        "series_id",
        *(column.alias(name) for name, column in data_columns.items()),
        basis.alias("basis"),
        when(is_unchanged, published["prompt"])
        .otherwise(series_prompt())
        .alias("prompt"),
        when(published.isNull(), "new")
        .when(is_unchanged, "reused")
        .otherwise("rewritten")
        .alias("action"),
        published["digest"].alias("published_digest"),
    )
    return nullify_failed_report_data(
        generate_summaries(prompts, "series_id", model, f"{folder}/answers"),
        list(data_columns),
    )


def _hash_columns(columns: list[str]) -> Column:
    return md5(to_json(struct(*columns)))


def _report_data_columns() -> dict[str, Column]:
    return {**card_columns(), "preview": preview_text(), "note": preview_note()}


def _with_model_summary(
    results: DataFrame, model: TextModel, answers_folder: str
) -> DataFrame:
    """Add model summaries to fetch results. Failed fetches keep their status; other rows take the model call's."""
    prompts = results.withColumn("prompt", when(status.is_ok(), series_prompt())).drop(
        "series_info", "observations"
    )
    ref_code = when(col("prompt").isNull(), col("ref_code")).otherwise(
        status.response_code(col("status"))
    )
    return generate_summaries(prompts, "series_id", model, answers_folder).withColumn(
        "ref_code", ref_code
    )


def _with_narrative(results: DataFrame) -> DataFrame:
    results = checkpointed(results)
    return results.join(
        summarize_documents(results.where(status.is_ok())), "series_id", "left"
    )
