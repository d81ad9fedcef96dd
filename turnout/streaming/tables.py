"""Streaming jobs that incrementally update keyed tables from the message log.

The target table is each job's only state. There is no watermark, so late data is never dropped.
"""

from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from turnout.functions.labels import batch_label
from turnout.functions.times import window_start_ms
from turnout.operators import versions
from turnout.operators.scoring import score, extract_scoring_inputs
from turnout.settings import output, setting
from turnout.sources.models import load_model
from turnout.sources.outputs import MergeTable
from turnout.sources.typed import read_typed_archive
from turnout.streaming.base import LogJob, foreach_batch_with_commit_id

_WINDOW_TOTALS_SCHEMA = """
    window_ms bigint, n_records bigint, n_scored bigint, n_predicted_yes bigint, n_correct bigint,
    total_probability double
"""
_CITY_TOTALS_SCHEMA = """
    group_country string, group_city string, n_scored bigint, n_predicted_yes bigint,
    n_actual_yes bigint, expected_yes double
"""


@dataclass
class CurrentRepliesJob(LogJob):
    """Bootstrap from the typed archive once, then upsert each reply's latest version from the log."""

    typed_archive: str = setting(
        "Parquet table of typed replies that the table starts from"
    )
    table: str = output("folder of the table")

    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark,
            self.table,
            versions.REPLY_VERSIONS_SCHEMA,
            versions.newest_versions,
            "rsvp_id",
        )

    def run(self, stop: Event | None = None) -> None:
        super().run(stop)
        if self.drain and not (stop and stop.is_set()):
            self._table().settle()

    def writer(self) -> DataStreamWriter:
        table = self._table()
        if not table.exists():
            archive_df = read_typed_archive(self.spark, self.typed_archive)
            table.merge(versions.extract_archive_versions(archive_df), "archive")
        return foreach_batch_with_commit_id(
            versions.extract_log_versions(self.records()), table.merge
        )

    def read(self) -> DataFrame:
        return self._table().read().drop("precedence")


@dataclass
class _ScoreTotalsJob(LogJob):
    model: str = setting(
        "a model folder, a Spark ML pipeline folder or a Parquet registry"
    )
    table: str = output("folder of the table")
    interval_seconds: float = setting("length of a batch", 3.0)

    def _scored(self) -> DataFrame:
        return score(
            extract_scoring_inputs(self.records()), load_model(self.spark, self.model)
        )

    def _totals(self, schema: str, key_columns: list[str]) -> MergeTable:
        def sum_by_key(df: DataFrame) -> DataFrame:
            sums = (
                F.sum(name).alias(name)
                for name in df.columns
                if name not in key_columns
            )
            return df.groupBy(*key_columns).agg(*sums)

        return MergeTable(self.spark, self.table, schema, sum_by_key)


@dataclass
class ScoreMonitorJob(_ScoreTotalsJob):
    """Count total and scored records, and positive and correct predictions, per time window."""

    def _table(self) -> MergeTable:
        return self._totals(_WINDOW_TOTALS_SCHEMA, ["window_ms"])

    def writer(self) -> DataStreamWriter:
        is_scorable = F.col("scorable")
        prediction = F.col("prediction")
        is_correct = prediction == batch_label(F.col("response"))
        increments_df = self._scored().select(
            window_start_ms(F.col("logged_at"), self.interval_ms).alias("window_ms"),
            F.lit(1).alias("n_records"),
            is_scorable.cast("int").alias("n_scored"),
            (is_scorable & (prediction == 1)).cast("int").alias("n_predicted_yes"),
            (is_scorable & is_correct).cast("int").alias("n_correct"),
            F.when(is_scorable, F.col("probability")).alias("total_probability"),
        )
        return foreach_batch_with_commit_id(increments_df, self._table().merge)

    def read(self) -> DataFrame:
        mean = F.try_divide("total_probability", "n_scored")
        return (
            self._table()
            .read()
            .withColumn("mean_probability", mean)
            .drop("total_probability")
        )


@dataclass
class CityScoresJob(_ScoreTotalsJob):
    """Maintain running totals of predicted and actual positive replies per city."""

    def _table(self) -> MergeTable:
        return self._totals(_CITY_TOTALS_SCHEMA, ["group_country", "group_city"])

    def writer(self) -> DataStreamWriter:
        scores_df = self._scored().filter("scorable")
        increments_df = scores_df.select(
            "group_country",
            "group_city",
            F.lit(1).alias("n_scored"),
            F.col("prediction").cast("int").alias("n_predicted_yes"),
            batch_label(F.col("response")).cast("int").alias("n_actual_yes"),
            F.col("probability").alias("expected_yes"),
        )
        return foreach_batch_with_commit_id(increments_df, self._table().merge)

    def read(self) -> DataFrame:
        return self._table().read()
