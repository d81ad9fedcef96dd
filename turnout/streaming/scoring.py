"""Streaming jobs that score the message log with saved models. None of them requires a shuffle."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from turnout.model import ResponseModel
from turnout.operators.scoring import disagreements, score, extract_scoring_inputs
from turnout.schemas import (
    DECLARED_MESSAGE_SCHEMA,
    FEATURE_COLUMNS,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
)
from turnout.settings import output, setting
from turnout.sources.files import Location
from turnout.sources.models import load_model, load_latest_models
from turnout.sources.outputs import AppendTable
from turnout.streaming.base import LogJob, foreach_batch_with_commit_id

logger = logging.getLogger(__name__)

SCORES_SCHEMA = """
    log_partition bigint, log_offset bigint, group_city string, group_lat double, group_lon double,
    response string, model_id bigint, margin double, probability double, prediction double,
    features array<double>, raw_scores array<double>, class_probabilities array<double>
"""
DISAGREEMENTS_SCHEMA = """
    log_partition bigint, log_offset bigint, group_city string, response string,
    old_probability double, new_probability double, new_prediction double
"""

_MODEL_LOCATION_HELP = (
    "a model folder, a Spark ML pipeline folder or a Parquet registry of models"
)


def score_features(features_df: DataFrame, model: ResponseModel) -> DataFrame:
    """Return scored rows matching ``SCORES_SCHEMA``. Per-class arrays list class 0 first."""
    margin = F.col("margin")
    probability = F.col("probability")
    return score(features_df, model).select(
        *features_df.columns,
        "model_id",
        margin,
        probability,
        "prediction",
        F.array(*FEATURE_COLUMNS).alias("features"),
        F.array(-margin, margin).alias("raw_scores"),
        F.array(1 - probability, probability).alias("class_probabilities"),
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``ScoringJob``'s output.

    Spark uses each ``leg=*`` folder's own file sink metadata log to find committed files.
    """
    folders = [f"{path}/{leg}" for leg in Location(spark, path).names("leg=*")] or [
        path
    ]
    return reduce(
        DataFrame.union, (spark.read.json(folder, SCORES_SCHEMA) for folder in folders)
    )


@dataclass
class _ScoringBase(LogJob):
    interval_seconds: float = setting("length of a batch", 3.0)
    as_declared: bool = setting(
        "parse with the types first declared, mistaken ones too", False
    )
    strict: bool = setting("fail on a complete message that has no coordinates", False)

    def features(self) -> DataFrame:
        inputs = extract_scoring_inputs(self.records(), self.as_declared)
        is_scorable = F.col("scorable")
        if self.strict:
            error_msg = F.format_string(
                "no coordinates at offset %2$d of partition %1$d", *POSITION_COLUMNS
            )
            is_scorable = F.when(
                F.col("complete") & ~is_scorable, F.raise_error(error_msg)
            ).otherwise(is_scorable)
        return inputs.filter(is_scorable).select(
            *POSITION_COLUMNS, "group_city", *FEATURE_COLUMNS, "response"
        )


@dataclass
class ScoringJob(_ScoringBase):
    """Score the log with a model loaded at startup, and append the scores to JSON files."""

    model: str = setting(_MODEL_LOCATION_HELP)
    scores: str | None = output(
        "folder for the scores; without one they go to the console", None
    )

    def writer(self) -> DataStreamWriter:
        model = load_model(self.spark, self.model)
        logger.info("scoring with %s", model)
        features_df = self.features()
        scores_df = score_features(features_df, model)
        message_schema = DECLARED_MESSAGE_SCHEMA if self.as_declared else MESSAGE_SCHEMA
        for schema in (message_schema, features_df.schema, scores_df.schema):
            print(schema.treeString())
        if self.scores is None:
            return scores_df.writeStream.format("console").option("truncate", False)
        return scores_df.writeStream.format("json").option(
            "path", self.leg().folder_in(self.scores)
        )


@dataclass
class RefreshingScoringJob(_ScoringBase):
    """Reload the current model before scoring each micro-batch, so updates need no restart."""

    model: str = setting(_MODEL_LOCATION_HELP)
    scores: str = output("folder for the scores")

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, self.scores, SCORES_SCHEMA, "json")

    def writer(self) -> DataStreamWriter:
        def score_batch(batch_df: DataFrame, commit_id: str) -> None:
            self.table.append(
                score_features(batch_df, load_model(self.spark, self.model)), commit_id
            )

        return foreach_batch_with_commit_id(self.features(), score_batch)


@dataclass
class ShadowScoringJob(LogJob):
    """Score with the current and previous models, and write records whose predictions differ."""

    models: str = setting("a model folder or a Parquet registry of models")
    disagreements: str = output("folder for the records with differing predictions")
    interval_seconds: float = setting("length of a batch", 3.0)

    def writer(self) -> DataStreamWriter:
        models = load_latest_models(self.spark, self.models, 2)
        disagreements_df = disagreements(self.records(), old=models[-1], new=models[0])
        return foreach_batch_with_commit_id(disagreements_df, self._table.append)

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> AppendTable:
        return AppendTable(self.spark, self.disagreements, DISAGREEMENTS_SCHEMA)
