"""Strategies for joining a typically small table to a large one. Each checks the size first."""

import math
from collections.abc import Iterable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.session import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_INLINE_ROWS = 100


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow table and add a hint for joining it to a much larger one.

    Tables of up to ``max_rows`` rows are broadcast to avoid shuffling the large side. Larger ones
    use a sort-merge join. Materializing removes any aggregation from the plan, which lets adaptive
    query execution split the large side's skewed keys.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= max_rows
        else materialized.hint("merge")
    )


def cross_join_small(
    df: DataFrame, small_df: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Cross join ``df`` with a small table, such as a set of models.

    Up to ``max_inline_rows`` rows are inlined in the plan as a literal, avoiding a shuffle. Larger
    tables are hashed into blocks of about that size, and ``df`` is joined to each block.
    """
    head = small_df.take(max_inline_rows + 1)
    if 0 < len(head) <= max_inline_rows:
        literal = F.array(
            *(F.struct(*map(F.lit, row)).cast(small_df.schema) for row in head)
        )
        return df.select("*", F.inline(literal))
    n_blocks = small_df.count() // max_inline_rows + 1
    blocks = small_df.withColumn(
        "block_no", F.pmod(F.hash(*small_df.columns), n_blocks)
    )
    replicated_df = df.withColumn(
        "block_no", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return replicated_df.join(broadcast_if_small(blocks), "block_no").drop("block_no")


def with_range_bucket(df: DataFrame, column: str, edges: Iterable[float]) -> DataFrame:
    """Add the bucket index ``range_no``: the number of distinct edges at or below the value."""
    splits = sorted({float(edge) for edge in edges if math.isfinite(edge)})
    if not splits:
        return df.withColumn("range_no", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf],
        inputCol=column,
        outputCol="range_no",
        handleInvalid="keep",
    )
    return bucketizer.transform(df).withColumn(
        "range_no", F.col("range_no").cast("int")
    )
