"""Base class for jobs that read the typed archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from turnout.settings import Job, setting
from turnout.sources.typed import read_typed_archive


@dataclass
class TypedArchiveJob(Job):
    """A batch job that reads the typed archive."""

    typed_archive: str = setting(
        "Parquet table of typed replies, such as to-table writes"
    )

    def archive(self) -> DataFrame:
        return read_typed_archive(self.spark, self.typed_archive)
