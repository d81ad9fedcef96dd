"""Preview the first labelled points of each batch while streaming the log."""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from turnout.functions.labels import format_point
from turnout.functions.times import window_start_ms
from turnout.operators import previews
from turnout.operators.messages import extract_labelled_points
from turnout.session import cached
from turnout.settings import output
from turnout.sources.outputs import MergeTable
from turnout.streaming.base import LogJob, foreach_batch_with_commit_id


def print_previews(points: DataFrame) -> None:
    """Print the first points of each batch. ``points`` must match ``BATCH_POINTS_SCHEMA``."""
    line = format_point(F.col("label"), F.col("group_lat"), F.col("group_lon"))
    preview_df = previews.preview_batches(points).withColumn("line", line)
    rows = preview_df.orderBy("batch_ms", "row_no").toLocalIterator()
    for (batch_ms, has_more), batch in itertools.groupby(
        rows, lambda r: (r.batch_ms, r.has_more)
    ):
        lines = [row.line for row in batch] + (["..."] if has_more else [])
        print(f"Batch at {batch_ms} ms", *lines, sep="\n  ", flush=True)


@dataclass
class PreviewJob(LogJob):
    """Print the first ten labelled points of each batch and save them to a table."""

    table: str = output("folder of the table")

    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark,
            self.table,
            previews.BATCH_POINTS_SCHEMA,
            previews.preview_candidates,
        )

    def writer(self) -> DataStreamWriter:
        batch_ms = window_start_ms(F.col("logged_at"), self.interval_ms)
        points = extract_labelled_points(self.records()).withColumn(
            "batch_ms", batch_ms
        )
        table = self._table()

        def save_and_print(batch_df: DataFrame, commit_id: str) -> None:
            with cached(previews.preview_candidates(batch_df)) as candidates:
                table.merge(candidates, commit_id)
                print_previews(candidates)

        return foreach_batch_with_commit_id(
            points.select(*previews.BATCH_POINT_COLUMNS), save_and_print
        )

    def read(self) -> DataFrame:
        return previews.preview_batches(self._table().read())
