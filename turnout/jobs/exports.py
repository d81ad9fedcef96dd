"""Jobs that export data for downstream steps. Rerunning a job overwrites its output."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.labels import format_point, parse_point
from turnout.functions.splits import is_train_by_random_split, is_train_by_key_split
from turnout.functions.times import utc_day
from turnout.jobs.base import TypedArchiveJob
from turnout.model import ResponseModel
from turnout.operators.examples import (
    extract_archive_examples,
    flatten_archive,
    label_replies,
)
from turnout.operators.lines import encode_line, decode_lines
from turnout.operators.messages import extract_labelled_points, with_parsed_message
from turnout.operators.scoring import score
from turnout.schemas import FEATURE_COLUMNS, MODEL_REGISTRY_SCHEMA
from turnout.session import create_literal_df
from turnout.settings import Job, output, setting
from turnout.sources.files import read_parquet
from turnout.sources.logs import open_log
from turnout.sources.models import load_model, save_model
from turnout.sources.outputs import ReplaceTable
from turnout.sources.stores import open_store


@dataclass
class DocumentsToTableJob(Job):
    """Convert the document store into a typed, nested table partitioned by day."""

    documents: str = setting(
        "the document store: a path or mongodb://host/database.collection"
    )
    table: str = output("folder of the table")

    def run(self) -> DataFrame:
        store = open_store(self.spark, self.documents)
        parsed_df = with_parsed_message(store.for_parsing(store.read()), F.col("body"))
        reply_day = utc_day(F.col("message.m_time")).alias("reply_day")
        # Rebalance by day to avoid small files while still splitting skewed partitions.
        typed_df = parsed_df.select("doc_id", "message.*", reply_day).hint(
            "rebalance", "reply_day"
        )
        return ReplaceTable(self.spark, self.table).replace(
            typed_df, partition_by=["reply_day"]
        )


@dataclass
class ExportPointsJob(Job):
    """Export labelled points from the log as text lines in the format (label,[lat,lon])."""

    log: str = setting("the message log: a path or kafka://host:port/topic")
    lines: str = output("folder for the text files")
    positions: bool = setting(
        "put partition and offset before each point, with tabs", False
    )

    def run(self) -> DataFrame:
        """Export the points and return them as parsed from the output files."""
        point_text = format_point(
            F.col("label"), F.col("group_lat"), F.col("group_lon")
        )
        log = open_log(self.spark, self.log)
        lines_df = extract_labelled_points(log.for_parsing(log.read())).select(
            encode_line(point_text, self.positions)
        )
        written_df = ReplaceTable(self.spark, self.lines, "text").replace(lines_df)
        return (
            decode_lines(written_df, self.positions)
            .withColumns(
                {"point_text": F.col("value"), "point": parse_point(F.col("value"))}
            )
            .select("*", "point.*")
            .drop("value", "point")
        )


@dataclass
class ExportExamplesJob(TypedArchiveJob):
    """Export labelled examples from the typed archive to a table."""

    examples: str = output("folder of the table")

    def run(self) -> DataFrame:
        labelled_df = label_replies(flatten_archive(self.archive()))
        examples_df = labelled_df.select(
            "archive_id", "group_city", *FEATURE_COLUMNS, "label"
        )
        return ReplaceTable(self.spark, self.examples).replace(examples_df)


@dataclass
class SplitJob(TypedArchiveJob):
    """Write an 80/20 train/test split of the examples, partitioned by is_train."""

    sets: str = output("folder for the two sets")
    method: Literal["random", "keyed"] = setting(
        "draw each example, or go by reply id", "keyed"
    )
    seed: int = setting("chooses the random split", 0)

    def run(self) -> DataFrame:
        examples_df = extract_archive_examples(self.archive())
        if self.method == "random":
            is_train = is_train_by_random_split(F.col("archive_id"), self.seed)
        else:
            examples_df = examples_df.dropna(subset="rsvp_id")
            is_train = is_train_by_key_split(F.col("rsvp_id"))
        split_df = examples_df.select(
            "archive_id",
            "rsvp_id",
            "group_city",
            *FEATURE_COLUMNS,
            "label",
            is_train.alias("is_train"),
        )
        return ReplaceTable(self.spark, self.sets).replace(
            split_df, partition_by=["is_train"]
        )


@dataclass
class ScoreArchiveJob(TypedArchiveJob):
    """Score every example in the typed archive with a saved model."""

    model: str = setting(
        "a model folder, a Spark ML pipeline folder or a Parquet registry"
    )
    scores: str = output("folder of the table")

    def run(self) -> DataFrame:
        scored_df = score(
            extract_archive_examples(self.archive()), load_model(self.spark, self.model)
        )
        output_df = scored_df.select(
            "archive_id",
            "group_city",
            *FEATURE_COLUMNS,
            "label",
            "margin",
            "probability",
            "prediction",
        )
        return ReplaceTable(self.spark, self.scores).replace(output_df)


@dataclass
class ExportModelsJob(Job):
    """Export each model in the registry to a separate directory named by model id."""

    registry: str = setting("Parquet table of the saved models")
    models: str = output("folder for the model folders")
    overwrite: bool = setting("replace models that are already there", False)

    def run(self) -> DataFrame:
        """Export the models and return them as reloaded from their directories."""
        registry_df = read_parquet(
            self.spark, self.registry, MODEL_REGISTRY_SCHEMA
        ).drop("saved_at")
        reloaded_rows = []
        for row in registry_df.toLocalIterator():
            model_dir = f"{self.models}/model-{row.model_id}"
            save_model(
                self.spark,
                ResponseModel(**row.asDict()),
                model_dir,
                overwrite=self.overwrite,
            )
            model = load_model(self.spark, model_dir)
            reloaded_rows.append([getattr(model, name) for name in registry_df.columns])
        return create_literal_df(self.spark, reloaded_rows, registry_df.schema)
