"""Bad record handling policies and a standalone validation job."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from turnout.operators.messages import with_labelled_point
from turnout.schemas import POSITION_COLUMNS
from turnout.session import cached
from turnout.settings import output, setting
from turnout.sources.logs import open_log
from turnout.sources.outputs import AppendTable
from turnout.streaming.base import LogJob, foreach_batch_with_commit_id

BadRecordPolicy = Literal["quarantine", "drop", "fail"]

QUARANTINE_SCHEMA = """
    log_partition bigint, log_offset bigint, logged_at timestamp, reason string, msg_value binary
"""


class BadRecordError(ValueError):
    """Raised for an invalid record when the policy is ``fail``."""


@dataclass
class BadRecordHandlingJob(LogJob):
    """Base class for jobs that flag invalid records with a non-null ``reason`` column."""

    quarantine: str | None = output(
        "folder for unusable records, with their bytes", None
    )
    on_bad_record: BadRecordPolicy = setting(
        "what to do with an unusable record", "quarantine"
    )

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.on_bad_record == "quarantine" and self.quarantine is None:
            raise ValueError(
                "name a quarantine folder, or choose another policy for bad records"
            )

    @property
    def quarantined(self) -> AppendTable:
        return AppendTable(self.spark, self.quarantine, QUARANTINE_SCHEMA)

    def usable(self, batch_df: DataFrame, commit_id: str) -> DataFrame:
        """Apply the bad record policy to a cached batch and return its valid records."""
        invalid_df = batch_df.filter(F.col("reason").isNotNull())
        if self.on_bad_record == "quarantine":
            quarantine_df = invalid_df.select(
                *POSITION_COLUMNS, "logged_at", "reason", "msg_value"
            )
            self.quarantined.append(quarantine_df, commit_id)
        elif self.on_bad_record == "fail" and (
            row := invalid_df.select(*POSITION_COLUMNS, "reason").first()
        ):
            raise BadRecordError(
                f"{row.reason} at offset {row.log_offset} of partition {row.log_partition}"
            )
        return batch_df.filter(F.col("reason").isNull())


@dataclass
class ValidateJob(BadRecordHandlingJob):
    """Forward records that are valid for every job, and reject the rest with a reason."""

    valid_log: str = output("the log that receives the good records")

    def writer(self) -> DataStreamWriter:
        records = self.records()
        valid_log = open_log(self.spark, self.valid_log)

        def route_records(batch_df: DataFrame, commit_id: str) -> None:
            with cached(batch_df):
                valid_log.append(
                    self.usable(batch_df, commit_id).drop("reason"), commit_id
                )

        return foreach_batch_with_commit_id(
            with_labelled_point(records).select(*records.columns, "reason"),
            route_records,
        )
