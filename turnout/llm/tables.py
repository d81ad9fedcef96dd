"""Helpers for intermediate tables and skew-resistant joins and ordering."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.operators.joins import MAX_BROADCAST_ROWS
from turnout.session import default_settings, create_literal_df, new_work_dir
from turnout.sources.files import temporary_folder

Store = Callable[[DataFrame], DataFrame]

_ROWS_PER_SALT = 128
_MAX_SALTS = 20_000
_MAX_SALTED_KEYS = 20_000
# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared directory and read it back. The files are not cleaned up."""
    return _written(rows, new_work_dir(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that writes temporary tables to the shared directory, deleted on exit."""
    table_ids = itertools.count()
    with temporary_folder(spark, purpose) as temp_dir:
        yield lambda rows: _written(rows, (temp_dir / str(next(table_ids))).path)


def _written(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Broadcast a narrow, materialized table if ``size`` (default: row count) is within the limit.

    Otherwise use a sort-merge join, where adaptive execution handles skew on the other side.
    """
    size = rows.count() if size is None else size
    return F.broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows.hint("merge")


def join_as_struct(
    rows: DataFrame, keys: Mapping[str, Column], table: DataFrame, how: str
) -> DataFrame:
    """Join ``rows`` of any schema, nesting its columns in a ``row`` struct to avoid name clashes."""
    key_columns = (key.alias(name) for name, key in keys.items())
    return rows.select(F.struct("*").alias("row"), *key_columns).join(
        table, list(keys), how
    )


def with_positional_names(rows: DataFrame, except_col: str) -> DataFrame:
    """Rename all columns but ``except_col`` by position, as ``mapInArrow`` rejects some names."""
    return rows.toDF(
        *(
            except_col if name == except_col else f"_{i}"
            for i, name in enumerate(rows.columns)
        )
    )


def salted_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Inner join ``rows`` to ``groups``, salting skewed join keys.

    ``groups`` is a materialized table with one row per key and the group size in ``n_rows``. Rows
    in the largest groups are salted by a hash of the ``by`` column, with the number of salts scaled
    to the group size. All other rows use salt 0, which exists for every group.
    """
    n_salts = F.least(F.ceil(F.col("n_rows") / _ROWS_PER_SALT), F.lit(_MAX_SALTS))
    hot_keys = (
        groups.filter(n_salts > 1)
        .orderBy(F.desc("n_rows"), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    salted = (
        rows.join(
            F.broadcast(hot_keys.select(*keys, n_salts.alias("n_salts"))),
            list(keys),
            "left",
        )
        .withColumn("salt", F.pmod(F.xxhash64(by), F.coalesce("n_salts", F.lit(1))))
        .drop("n_salts")
    )
    replicated = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "salt"]).drop("salt")


def with_range_partition(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition rows evenly by ``sort_cols`` and add the partition ID as ``range_no``."""
    return rows.repartitionByRange(*sort_cols).withColumn(
        "range_no", F.spark_partition_id()
    )


def with_block(
    rows: DataFrame,
    weight: Column,
    block_weight: int,
    sort_cols: list[str],
    store: Store,
) -> DataFrame:
    """Add a ``block`` ID that groups sorted rows into blocks weighing about ``block_weight``.

    The running total is computed within range partitions. Only one total per partition is
    collected to the driver.
    """
    partitioned = store(with_range_partition(rows, *sort_cols))
    totals = dict(sorted(partitioned.groupBy("range_no").agg(F.sum(weight)).collect()))
    offsets = list(zip(totals, itertools.accumulate(totals.values(), initial=0)))
    offsets_df = create_literal_df(
        rows.sparkSession, offsets, "range_no int, range_start long"
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_weight = F.col("range_start") + F.sum(weight).over(window) - weight
    return (
        partitioned.join(broadcast_if_small(offsets_df, len(offsets)), "range_no")
        .withColumn("block", F.floor(preceding_weight / block_weight))
        .drop("range_no", "range_start")
    )


def sample_by_hash(rows: DataFrame, by: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hashes of ``by``, independent of partitioning."""
    normalized_hash = F.pmod(F.xxhash64(by), F.lit(2**53)) / 2**53
    oversample_fraction = (1.2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(normalized_hash < oversample_fraction)
        .orderBy(normalized_hash, by)
        .limit(size)
    )
