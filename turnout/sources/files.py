"""File and directory utilities for any Hadoop-compatible file system.

Output is never deleted or overwritten. It is written to a hidden staging path and then renamed, so
readers never see a partial write. Like Spark's streaming checkpoints, this requires a file system
with atomic rename.
"""

import itertools
import json
import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from turnout.session import new_work_dir

# Spark's default minimum split size, and the minimum input size that justifies a parsing task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_PARSING_BYTES = 2**18


class Location:
    """A path to a file or directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self._path()
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        shorter, longer = sorted([self._absolute(), other._absolute()], key=len)
        return longer.startswith(shorter)

    def _absolute(self) -> str:
        default_fs, _ = Location(self.spark, ".")._resolve()
        qualified = self._path().makeQualified(
            default_fs.getUri(), default_fs.getWorkingDirectory()
        )
        return qualified.toString() + "/"

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob pattern, in ascending order."""
        return self.last_names(pattern, None)[::-1]

    def last_names(self, pattern: str, count: int | None) -> list[str]:
        """List the last ``count`` entry names that match a glob pattern, in descending order."""
        file_system, path = (self / pattern)._resolve()
        matches = file_system.globStatus(path) or []
        return [
            entry.getPath().getName()
            for entry in itertools.islice(reversed(matches), count)
        ]

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size in bytes of each data file at or under this path."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return
        files = file_system.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                yield file.getLen()

    def usage(self) -> tuple[int, int]:
        """Return this directory's total size in bytes and its recursive subdirectory count."""
        file_system, path = self._resolve()
        summary = file_system.getContentSummary(path)
        return summary.getLength(), summary.getDirectoryCount() - 1

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    @contextmanager
    def publishing(self, name: str) -> Iterator["Location"]:
        """Yield a hidden staging path and rename it to ``name`` on success."""
        staging = self / f"_unfinished-{uuid.uuid4().hex}"
        yield staging
        staging.rename(self / name)

    def rename(self, target: "Location") -> None:
        if target.exists():
            raise FileExistsError(f"another writer has created {target.path}")
        file_system, source = self._resolve()
        if not file_system.rename(source, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> dict:
        return json.loads(self.read_bytes())

    def write_json(self, content: dict) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Create a temporary directory shared by all executors and delete it on exit."""
    temp_dir = Location(spark, new_work_dir(spark, purpose))
    temp_dir.make_folder()
    try:
        yield temp_dir
    finally:
        file_system, path = temp_dir._resolve()
        file_system.delete(path, True)


class VersionedDirectory:
    """A directory of numbered versions (``v000000001``, ...), where the highest is current."""

    _DIGITS = 9

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    def newest_numbers(self, count: int | None) -> list[int]:
        """Return up to ``count`` published version numbers, newest first."""
        names = self.folder.last_names("v" + "[0-9]" * self._DIGITS, count)
        return [int(name.removeprefix("v")) for name in names]

    def current_number(self) -> int:
        """Return the current version number, or 0 if no version has been published."""
        return max(self.newest_numbers(1), default=0)

    def __getitem__(self, number: int) -> Location:
        return self.folder / self._name(number)

    def current(self) -> Location | None:
        number = self.current_number()
        return self[number] if number else None

    @contextmanager
    def publishing(self, number: int | None = None) -> Iterator[Location]:
        """Yield a staging path and publish it on success as version ``number`` (default: next)."""
        if number is None:
            number = self.current_number() + 1
        with self.folder.publishing(self._name(number)) as staging:
            yield staging

    def hide_superseded(self) -> None:
        """Rename superseded versions with an underscore prefix so Spark readers ignore them."""
        for number in self.newest_numbers(None)[1:]:
            self[number].rename(self.folder / f"_superseded-{self._name(number)}")

    def _name(self, number: int) -> str:
        return f"v{number:0{self._DIGITS}d}"


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of a table's current version, or ``path`` if the table is unversioned."""
    version = VersionedDirectory(spark, path).current()
    return path if version is None else version.path


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file, or recursively read a directory (its current version, if versioned)."""
    return spark.read.load(
        resolve_current_path(spark, path), "parquet", schema, recursiveFileLookup=True
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or all existing and new Parquet files under a directory."""
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so wrap the file name in a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def repartition_if_small(df: DataFrame, path: str, unique_column: str) -> DataFrame:
    """Repartition a small input whose file scan would otherwise leave cores idle.

    Messages compress so well that Spark's smallest split takes seconds to parse. Input with at
    least one split per two cores is returned unchanged, so large tables are never shuffled here.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = n_splits = 0
    for size in Location(df.sparkSession, path).file_sizes():
        n_bytes += size
        n_splits += math.ceil(size / _MIN_SPLIT_BYTES)
        if 2 * n_splits >= n_cores:
            return df
    n_partitions = min(n_cores, n_bytes // _MIN_PARSING_BYTES)
    return (
        df.repartition(n_partitions, unique_column)
        if n_partitions > 2 * n_splits
        else df
    )
