"""Settings for a one-off job run over a full dataset."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from turnout.session import new_work_dir
from turnout.sources.dataset import read_table, table_path

# Jobs with multiple outputs cache each batch, which takes about ten times its size on disk.
_BATCH_BYTES_PER_CORE = 64 * 2**20


class RunContext:
    """Input table paths and a fresh output directory for a single run."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark = spark
        self._data_dir = data_dir
        self._work_dir = new_work_dir(spark, name)

    def table(self, name: str) -> str:
        return table_path(self._data_dir, name)

    def folder(self, name: str) -> str:
        return f"{self._work_dir}/{name}"

    @property
    def batch_limit(self) -> int:
        return _BATCH_BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism

    def whole_log(self, **overrides) -> dict:
        """Return settings that make a streaming job read the entire log and then stop."""
        return {
            "log": self.table("rsvp_log"),
            "start_at": "earliest",
            "batch_limit": self.batch_limit,
            "progress": self.folder("progress"),
            "drain": True,
            **overrides,
        }

    def pauses(self, *elapsed_seconds: int) -> list[int | None]:
        """Return ``until_micros`` cutoffs at the given times after the first record.

        The list ends with None, for a final run with no cutoff.
        """
        log_df = read_table(self._spark, self._data_dir, "rsvp_log")
        start_micros = log_df.agg(F.unix_micros(F.min("logged_at"))).first()[0] or 0
        return [*(start_micros + seconds * 10**6 for seconds in elapsed_seconds), None]
