"""End-to-end CLI tests, from argument parsing to output files."""

from pathlib import Path

import pytest

from seriesmill import cli
from seriesmill.plans import refresh
from seriesmill.queries.listing import all_queries

MODEL_OPTION = "--model seriesmill.models.stand_ins:checksum_model"


@pytest.fixture
def run(spark, awkward_dir, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    for env_var in (cli.SOURCE_KEY, cli.MODEL_KEY):
        monkeypatch.delenv(env_var, raising=False)
    return lambda command, output_dir=out: cli.main(
        [*command.split(), "--data", awkward_dir, "--out", output_dir]
    )


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("query series_cards --format json", "*.json"),
        ("fetch --source stored --limit 3 --order asc", "documents/*.json"),
        (f"report --source stored --keep-partial {MODEL_OPTION}", "reports/*.parquet"),
        (
            f"summarize --instalments 2 {MODEL_OPTION}",
            "outcomes/verdict=accepted/*.parquet",
        ),
        (f"summarize --resume {MODEL_OPTION}", "summaries/*/*.parquet"),
        (
            f"describe --model-tasks 2 --model-concurrency 3 {MODEL_OPTION}",
            "outcomes/*.parquet",
        ),
        ("screen", "posted/verdict=accepted/kind=series/*.parquet"),
        ("audit --tolerance 0.05", "quarantine/*.parquet"),
        ("export", "summaries/json/*.json"),
        ("stream rate --files-per-batch 1", "rates/*/*.parquet"),
    ],
)
def test_command_writes_expected_output(run, out, command, written):
    run(command)
    assert list(Path(out).glob(written))


def test_refresh_ingests_landed_responses(spark, run, out):
    run("land", f"{out}/landed")
    run(f"refresh --landed {out}/landed")
    assert (
        refresh.catalog_table(spark, out).read().where("action = 'inserted'").count()
        > 0
    )
    run(f"fetch --source refreshed:{out}", f"{out}/fetched")
    assert list(Path(out).glob("fetched/documents/*.json"))


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("fetch --source https://source.invalid", "API key"),
        ("fetch --source nowhere", "--source"),
        ("fetch --source refreshed:nowhere", "no refreshed"),
        ("fetch --limit 0", "limit"),
        ("summarize", "--model"),
        ("describe --model small --model-url https://model.invalid", "API key"),
    ],
)
def test_usage_error_is_reported_before_writing_output(
    run, out, capsys, command, complaint
):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err
    assert not Path(out).exists()
