"""CLI with one subcommand per job, one option per setting, and a ``report`` command to run plans."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import MISSING, Field, dataclass, fields
from typing import Literal, get_args

from pyspark.sql import SparkSession

from turnout.jobs import exports, repair, training
from turnout.plans import catalog
from turnout.settings import Job, get_setting_choices, output, setting
from turnout.streaming import (
    archive,
    bad_records,
    continuous,
    online,
    preview,
    progress,
    publish,
    scoring,
    services,
    tables,
)


@dataclass
class ReportJob(Job):
    """Run a predefined plan on a directory of tables, and show or save the result."""

    plan: Literal[tuple(catalog.PLANS)] = setting("the plan to run")
    data_dir: str = setting("folder with the tables, each as <name>.parquet")
    result: str | None = output("new folder for the whole result, as Parquet", None)
    rows: int = setting("how many rows to show if the result is not saved", 20)

    def run(self) -> None:
        result_df = catalog.PLANS[self.plan](self.spark, self.data_dir)
        if self.result is None:
            result_df.show(self.rows, truncate=60)
        else:
            result_df.write.parquet(self.result)


COMMANDS: dict[str, type[Job]] = {
    "publish": publish.PublishJob,
    "archive": archive.ArchiveJob,
    "train": training.TrainJob,
    "score": scoring.ScoringJob,
    "learn": online.OnlineLearningJob,
    "feed-to-scores": services.FeedToScoresService,
    "all-consumers": services.AllConsumersService,
    "continuous": continuous.ContinuousService,
    "resume-archive": archive.ResumedArchiveJob,
    "dedup": archive.DedupJob,
    "validate": bad_records.ValidateJob,
    "current-replies": tables.CurrentRepliesJob,
    "offset-log": progress.OffsetLogJob,
    "preview": preview.PreviewJob,
    "score-refreshing": scoring.RefreshingScoringJob,
    "score-shadow": scoring.ShadowScoringJob,
    "score-monitor": tables.ScoreMonitorJob,
    "score-cities": tables.CityScoresJob,
    "score-archive": exports.ScoreArchiveJob,
    "fit": training.FitArchiveJob,
    "fit-per-country": training.FitPerCountryJob,
    "promote": training.PromoteJob,
    "to-table": exports.DocumentsToTableJob,
    "export-examples": exports.ExportExamplesJob,
    "export-points": exports.ExportPointsJob,
    "export-models": exports.ExportModelsJob,
    "split": exports.SplitJob,
    "republish": repair.RepublishJob,
    "backfill": repair.BackfillJob,
    "compact": repair.CompactJob,
    "report": ReportJob,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "turnout",
        description="Archive, score and learn from a stream of event replies.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job_class in COMMANDS.items():
        description = inspect.getdoc(job_class)
        subparser = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        setting_fields = [
            field for field in fields(job_class) if "description" in field.metadata
        ]
        for field in sorted(
            setting_fields, key=lambda field: field.default is not MISSING
        ):
            subparser.add_argument(
                "--" + field.name.replace("_", "-"), **_get_argument_options(field)
            )
    return parser


def _get_argument_options(field: Field) -> dict:
    options = {"help": field.metadata["description"]}
    if field.default is MISSING:
        options["required"] = True
    elif field.default is not None:
        options["default"] = field.default
        options["help"] += " (default: %(default)s)"

    if field.type is bool:
        options["action"] = argparse.BooleanOptionalAction
    elif choices := get_setting_choices(field):
        options["choices"] = choices
    else:
        options["type"], *_ = get_args(field.type) or [field.type]
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. The master URL and Spark config come from ``spark-submit``."""
    settings = vars(build_parser().parse_args(argv))
    command = settings.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("turnout").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"turnout {command}").getOrCreate()
    job = COMMANDS[command](spark, **settings)
    with progress.logged_progress(spark):
        job.run()
