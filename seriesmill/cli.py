"""The command line: ``python -m seriesmill COMMAND``.

Keys are read from the environment, never from arguments, which other users of a machine can see.
"""

import os
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from seriesmill.limits import CALLS_PER_MINUTE, FETCH_LIMIT, NEWEST_FIRST, SORT_ORDERS
from seriesmill.models.base import TextModel
from seriesmill.models.hosted import hosted_model
from seriesmill.plans import (
    audit,
    fetch,
    landing,
    publish,
    refresh,
    reports,
    screening,
    summarize,
)
from seriesmill.queries.listing import all_queries
from seriesmill.session import build_session
from seriesmill.sources.json_files import read_payload_files, read_request_files
from seriesmill.sources.remote import HttpTransport, RemoteSource
from seriesmill.sources.replies import RecordedSource
from seriesmill.sources.tables import Tables
from seriesmill.storage.files import FILE_FORMATS, PARQUET, write_records
from seriesmill.streaming import series, source_health, summaries
from seriesmill.streaming.runner import StreamOptions

SOURCE_KEY = "SERIESMILL_SOURCE_KEY"
MODEL_KEY = "SERIESMILL_MODEL_KEY"

RECORDED = "recorded"
STORED = "stored"
REFRESHED = "refreshed:"
SAVED = "saved:"
STREAMS = (
    "requests",
    "payloads",
    "observations",
    "summaries",
    "waits",
    "rate",
    "outages",
)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    try:
        args.run(args)
    except ValueError as mistake:
        parser.error(str(mistake))


def _list(args: Namespace) -> None:
    """Name every query and say what it returns."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__}")


def _query(args: Namespace) -> None:
    """Run one query, and write its result or show the first rows."""
    result = all_queries()[args.name](_build_tables(args).spark, args.data)
    if args.out:
        write_records(result, args.out, args.format)
    else:
        result.show()


def _fetch(args: Namespace) -> None:
    """Write one document per requested series, and the requests that failed."""
    tables = _build_tables(args)
    fetch.fetch_series(
        tables.requests(), _build_source(args, tables), args.out, args.limit, args.order
    )


def _land(args: Namespace) -> None:
    """Land the raw replies that the output folder still lacks; run it again after a stop."""
    if args.source == STORED or args.source.startswith(REFRESHED):
        raise ValueError("stored series have no replies to land")
    tables = _build_tables(args)
    source = _build_source(args, tables)
    progress = landing.resume_fetch(
        tables.requests(), source, args.out, args.limit, args.order, args.instalments
    )
    progress.groupBy("complete", "calls").count().show()


def _report(args: Namespace) -> None:
    """Write one report or error per request. Without a model, summaries are computed from the data."""
    tables = _build_tables(args)
    model = _build_model(args) if args.model or args.model_url else None
    reports.series_reports(
        tables.requests(),
        _build_source(args, tables),
        args.out,
        model,
        args.keep_partial,
    )


def _summarize(args: Namespace) -> None:
    """Write one summary or rejection per posted document."""
    tables = _build_tables(args)
    requests = (
        read_request_files(tables.spark, args.json_folder)
        if args.json_folder
        else tables.summary_requests()
    )
    if args.resume:
        summarize.resume_summaries(
            requests, tables.model_calls(), _build_model(args), args.out
        )
    else:
        summarize.summarize_documents(requests, _build_model(args), args.out)


def _describe(args: Namespace) -> None:
    """Write a model's summary of every saved series document."""
    summarize.summarize_series(
        _build_tables(args).documents(), _build_model(args), args.out
    )


def _screen(args: Namespace) -> None:
    """Sort requests, payloads and posted documents into accepted and quarantined ones."""
    tables = _build_tables(args)
    screening.screen_requests(tables.requests(), f"{args.out}/requests")
    screening.screen_envelopes(tables.payloads(), f"{args.out}/envelopes")
    screening.screen_records(tables.payloads(), f"{args.out}/records")
    screening.screen_documents(tables.summary_requests(), f"{args.out}/posted")


def _refresh(args: Namespace) -> None:
    """Merge raw rows and payloads into the store in the output folder. With a model, also keep its reports."""
    tables = _build_tables(args)
    payloads = (
        landing.read_landed_responses(tables.spark, args.landed)
        if args.landed
        else tables.payloads()
    )
    if args.model or args.model_url:
        reports.refresh_reports(
            tables.stored_source(), payloads, args.out, _build_model(args)
        )
    else:
        refresh.refresh_store(tables.stored_source(), payloads, args.out)


def _audit(args: Namespace) -> None:
    """Check every saved document against the stored history, and set aside those that disagree."""
    tables = _build_tables(args)
    verdicts = audit.audit_documents(
        tables.documents(), tables.history(), args.out, args.tolerance
    )
    verdicts.groupBy("status").count().show()


def _export(args: Namespace) -> None:
    """Write the saved documents and the recorded summaries as Parquet and JSON lines."""
    tables = _build_tables(args)
    publish.write_series_documents(tables.documents(), f"{args.out}/documents")
    publish.write_summaries(
        tables.summary_requests(), tables.model_calls(), f"{args.out}/summaries"
    )


def _stream(args: Namespace) -> None:
    """Run a streaming job on the files that arrive in the input tables."""
    tables = _build_tables(args)
    options = StreamOptions(args.out, args.every, args.redelivery_horizon)

    def arriving(name: str) -> DataFrame:
        return tables.stream(name, args.files_per_batch)

    jobs = {
        "requests": lambda: series.answer_requests(
            arriving("fetch_requests"), tables.stored_source(), options
        ),
        "payloads": lambda: series.ingest_payloads(
            arriving("source_payloads"), options
        ),
        "observations": lambda: series.track_latest_observations(
            arriving("raw_observations"), options
        ),
        "summaries": lambda: summaries.summarize_requests(
            arriving("summary_requests"), _build_model(args), options
        ),
        "waits": lambda: summaries.track_summary_waits(
            arriving("summary_requests"), arriving("model_calls"), options
        ),
        "rate": lambda: source_health.track_source_rate(
            arriving("source_payloads"), options
        ),
        "outages": lambda: source_health.track_source_outages(
            arriving("source_payloads"), options
        ),
    }
    jobs[args.job]().finish()


def _build_tables(args: Namespace) -> Tables:
    return Tables(build_session(args.master, dict(args.conf)), args.data)


def _build_source(args: Namespace, tables: Tables) -> fetch.Source:
    if args.source == STORED:
        return tables.stored_source()
    if args.source.startswith(REFRESHED):
        return refresh.refreshed_source(
            tables.spark, args.source.removeprefix(REFRESHED)
        )
    if args.source == RECORDED:
        return tables.recorded_source()
    if args.source.startswith(SAVED):
        return RecordedSource(
            read_payload_files(tables.spark, args.source.removeprefix(SAVED))
        )
    if not args.source.startswith(("https://", "http://")):
        raise ValueError(
            f"--source must be {RECORDED}, {STORED}, {REFRESHED}FOLDER, {SAVED}FOLDER or a web address"
        )
    named = (re.fullmatch(rf"{SOURCE_KEY}_(\d+)", variable) for variable in os.environ)
    account_keys = {int(match[1]): os.environ[match[0]] for match in named if match}
    transport = HttpTransport(args.source, os.environ.get(SOURCE_KEY), account_keys)
    return RemoteSource(transport, args.calls_per_minute)


def _build_model(args: Namespace) -> TextModel:
    if not args.model:
        raise ValueError("--model is required")
    if args.model_url:
        model = hosted_model(args.model_url, args.model, os.environ.get(MODEL_KEY, ""))
    else:
        model = resolve_name(args.model)()
    chosen = {
        "instalments": args.instalments,
        "tasks": args.model_tasks,
        "concurrency": args.model_concurrency,
    }
    return replace(model, **{name: value for name, value in chosen.items() if value})


def _build_parser() -> ArgumentParser:
    inputs, output, source, selection, model = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    inputs.add_argument("--data", required=True, help="folder with the input tables")
    inputs.add_argument(
        "--master", help="Spark master, if not the one in Spark's own configuration"
    )
    inputs.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="Spark setting",
    )
    output.add_argument("--out", required=True, help="folder to write to")
    source.add_argument(
        "--source",
        default=RECORDED,
        help=f"{RECORDED}, {STORED}, {REFRESHED}FOLDER, {SAVED}FOLDER, "
        f"or a live source's address with the key in {SOURCE_KEY}[_ACCOUNT]",
    )
    source.add_argument(
        "--calls-per-minute",
        type=int,
        default=CALLS_PER_MINUTE,
        help="the allowance of one key",
    )
    selection.add_argument(
        "--limit", type=int, default=FETCH_LIMIT, help="observations per series"
    )
    selection.add_argument("--order", choices=SORT_ORDERS, default=NEWEST_FIRST)
    model.add_argument(
        "--model",
        help="a hosted model's name, or MODULE:FUNCTION that returns a TextModel",
    )
    model.add_argument(
        "--model-url",
        help=f"a hosted model's chat endpoint, with the key in {MODEL_KEY}",
    )
    model.add_argument(
        "--instalments", type=int, help="store the answers in this many parts"
    )
    model.add_argument(
        "--model-tasks", type=int, help="call the model from this many tasks"
    )
    model.add_argument(
        "--model-concurrency", type=int, help="calls that each task keeps in flight"
    )

    parser = ArgumentParser(
        prog="seriesmill",
        description="Fetch, clean, analyse and summarise time series in bulk.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(_list)
    query = command(_query, inputs)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--out", help="folder to write to")
    query.add_argument("--format", choices=FILE_FORMATS, default=PARQUET)
    command(_fetch, inputs, output, source, selection)
    land = command(_land, inputs, output, source, selection)
    land.add_argument(
        "--instalments",
        type=int,
        default=1,
        help="land each kind of reply in this many parts",
    )
    report = command(_report, inputs, output, source, model)
    report.add_argument(
        "--keep-partial",
        action="store_true",
        help="show the data even if its summary failed",
    )
    summary = command(_summarize, inputs, output, model)
    summary.add_argument(
        "--json-folder", help="read the requests from JSON files instead of the table"
    )
    summary.add_argument(
        "--resume",
        action="store_true",
        help="reuse the answers recorded in model_calls",
    )
    command(_describe, inputs, output, model)
    command(_screen, inputs, output)
    merge = command(_refresh, inputs, output, model)
    merge.add_argument(
        "--landed",
        help="take the payloads from this folder, as written by the land command",
    )
    check = command(_audit, inputs, output)
    check.add_argument(
        "--tolerance",
        type=float,
        default=0.01,
        help="the share by which a figure may be off",
    )
    command(_export, inputs, output)
    stream = command(_stream, inputs, output, model)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--redelivery-horizon", help="how long to remember IDs, such as '7 days'"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser
