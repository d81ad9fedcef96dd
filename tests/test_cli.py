"""Test the command-line interface."""

import logging
from pathlib import Path

import pytest

from tests.made_up import write_stream_file, make_log_rows, make_reply
from turnout import cli
from turnout.plans.catalog import PLANS
from turnout.sources.stores import FileStore


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level(logging.INFO, "turnout")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"turnout {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "seconds"),
    [
        ("archive --archive a", 5),
        ("score --model m", 3),
        ("learn --predictions p --weights w", 5),
    ],
)
def test_streaming_commands_default_to_newest_offset_and_no_drain(arguments, seconds):
    parsed = cli.build_parser().parse_args(f"{arguments} --log l --progress p".split())
    assert (parsed.interval_seconds, parsed.start_at, parsed.drain) == (
        seconds,
        "newest",
        False,
    )


@pytest.mark.parametrize(
    ("page", "names"), [("README.md", cli.COMMANDS), ("docs/plans.md", PLANS)]
)
def test_every_command_and_plan_is_documented(page, names):
    text = (Path(__file__).parents[1] / page).read_text(encoding="utf-8")
    assert [name for name in names if f"`{name}`" not in text] == []


def test_reports_missing_required_argument(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["train", "--model", "somewhere"])
    assert "required: --documents" in capsys.readouterr().err


def test_archive_command_runs_job(spark, folder):
    write_stream_file(folder("log"), make_log_rows([make_reply(), "ping"]))
    path_args = [f"--{name}={folder(name)}" for name in ("log", "archive", "progress")]
    cli.main(
        [
            "archive",
            *path_args,
            "--start-at=earliest",
            "--on-bad-record=drop",
            "--drain",
        ]
    )
    assert FileStore(spark, folder("archive")).read().collect() == [(0, make_reply())]


def test_report_command_prints_and_saves_result(spark, datasets, folder, capsys):
    report_args = [
        "report",
        "--plan=label_rule_comparison",
        f"--data-dir={datasets['one_sided']}",
    ]
    cli.main(report_args)
    assert "online_label" in capsys.readouterr().out
    cli.main([*report_args, f"--result={folder('result')}"])
    assert spark.read.parquet(folder("result")).collect() == [
        ("yes", 1, 1.0, 1.0, 1.0, True)
    ]
