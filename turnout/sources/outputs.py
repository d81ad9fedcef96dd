"""Output tables that stay consistent across job interruptions, reruns and batch replays."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from turnout.operators.joins import MAX_BROADCAST_ROWS
from turnout.session import create_literal_df
from turnout.sources.files import Location, VersionedDirectory


class AppendTable:
    """An append-only table that stores each named commit in a ``commit=<name>`` directory.

    Appending under an existing commit name is a no-op, which makes batch replays idempotent. Any
    Spark reader can load the table as a partitioned directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema
        self._format = file_format
        self._partition_by = list(partition_by)

    def location(self, commit: str) -> Location:
        return self._folder / f"commit={commit}"

    def has(self, commit: str) -> bool:
        return self.location(commit).exists()

    def append(self, df: DataFrame, commit: str) -> None:
        if not self.has(commit):
            with self._folder.publishing(f"commit={commit}") as staging:
                df.write.save(
                    staging.path, self._format, partitionBy=self._partition_by
                )

    def read(self, commit: str | None = None) -> DataFrame:
        """Read one commit, or the whole table if ``commit`` is None."""
        source = self._folder if commit is None else self.location(commit)
        if not source.exists():
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.load(source.path, self._format, self._schema).drop(
            "commit"
        )

    def read_without(self, commit: str) -> DataFrame:
        """Read all commits except the given one. The table must exist."""
        schema = f"{self._schema}, commit string"
        df = self._spark.read.load(self._folder.path, self._format, schema)
        return df.filter(df["commit"] != commit).drop("commit")


class ReplaceTable:
    """A table that is atomically replaced in full. Readers see the latest committed version."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._spark = spark
        self._versions = VersionedDirectory(spark, path)
        self._format = file_format

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a DataFrame as the next version, then read that version back."""
        with self._versions.publishing() as staging:
            df.write.save(staging.path, self._format, partitionBy=list(partition_by))
            # Save the schema: partition column types can't be recovered from directory names
            # or from an empty table.
            (staging / "_schema.json").write_json(
                {"columns": df.schema.toNullable().toDDL()}
            )
        self._versions.hide_superseded()
        return self.read()

    def read(self) -> DataFrame:
        current = self._versions.current()
        if current is None:
            raise FileNotFoundError(
                f"no finished version in {self._versions.folder.path}"
            )
        schema = (current / "_schema.json").read_json()["columns"]
        return self._spark.read.load(current.path, self._format, schema)


class MergeTable:
    """A keyed merge-on-read table that supports batch upserts.

    ``combine`` reduces rows by key, for example by summing them or keeping the latest. It must
    accept its own output as input and be independent of row order.

    Each batch appends only its combined changes as a delta, so write cost is independent of table
    size, and reads merge the deltas with the base. Once the deltas reach the size of the base,
    they are compacted into the base of a new version, which keeps total bytes written proportional
    to the input. With a very large base, compaction runs sooner, before there are too many commit
    directories to list.

    If the rows have a non-null ``key``, reads merge only the base rows whose keys have changed and
    avoid shuffling the rest. This requires the set of changed keys to be small enough to
    broadcast.
    """

    _BASE = "base"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        key: str | None = None,
        min_commits_per_version: int = 32,
        max_commits_per_version: int = 2048,
    ):
        self._spark = spark
        self._versions = VersionedDirectory(spark, path)
        self._schema = schema
        self._combine = combine
        self._key = key
        self._min_commits = min_commits_per_version
        self._max_commits = max_commits_per_version

    def exists(self) -> bool:
        return self._versions.current() is not None

    def merge(self, df: DataFrame, commit: str) -> None:
        """Upsert a batch. Replaying the most recent batch is a no-op."""
        version = self._versions.current()
        if version is None:
            self._start_version(df, commit)
            return
        commits = self._commits(version)
        if commits.has(commit):
            return
        if self._is_outgrown(version):
            self._start_version(commits.read().unionByName(df), commit)
        else:
            commits.append(self._combine(df), commit)

    def read(self) -> DataFrame:
        version = self._versions.current()
        if version is None or self._key is None or self._has_many_changes(version):
            return self._combine(self.read_uncombined())
        commits = self._commits(version)
        base_df = commits.read(self._BASE)
        delta_df = commits.read_without(self._BASE)
        changed_keys_df = delta_df.select(self._key).hint("broadcast")
        merged_df = self._combine(
            base_df.join(changed_keys_df, self._key, "left_semi").unionByName(delta_df)
        )
        return base_df.join(changed_keys_df, self._key, "left_anti").unionByName(
            merged_df
        )

    def read_uncombined(self) -> DataFrame:
        """Read the base and delta rows as stored, without merging them."""
        version = self._versions.current()
        if version is None:
            return create_literal_df(self._spark, [], self._schema)
        return self._commits(version).read()

    def settle(self) -> None:
        """Compact the table if the deltas are too large to broadcast on read.

        Must not be called while a batch is in progress.
        """
        version = self._versions.current()
        if version is not None and self._has_many_changes(version):
            self._start_version(self.read_uncombined(), "settled")

    def _has_many_changes(self, version: Location) -> bool:
        return (
            self._commits(version).read_without(self._BASE).count() > MAX_BROADCAST_ROWS
        )

    def _commits(self, version: Location) -> AppendTable:
        return AppendTable(self._spark, version.path, self._schema)

    def _is_outgrown(self, version: Location) -> bool:
        total_bytes, n_commits = version.usage()
        if n_commits < self._min_commits:
            return False
        base_bytes, _ = self._commits(version).location(self._BASE).usage()
        return total_bytes >= 2 * base_bytes or n_commits >= self._max_commits

    def _start_version(self, df: DataFrame, commit: str) -> None:
        with self._versions.publishing() as staging:
            commits = self._commits(staging)
            commits.append(self._combine(df), self._BASE)
            commits.location(commit).make_folder()
