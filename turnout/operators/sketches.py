"""Approximate grouped aggregations using mergeable sketches.

A sketch takes up to a few hundred kilobytes, and a hot key has one in every task. Merging them all
at once would send gigabytes to a single task, so they are merged in two stages.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_N_FIRST_MERGES = 256

# These sizes give a 0.6% standard error for distinct counts and a 0.02% rank error for quantiles.
_HLL_LOG_REGISTERS = 15
_KLL_SIZE = 16_384


class SketchAggregate(NamedTuple):
    """A pair of aggregates: one builds a sketch, the other merges sketches into the result."""

    sketch: Column
    finish: Callable[[Column], Column]


def approx_distinct_count(value: Column) -> SketchAggregate:
    return SketchAggregate(
        F.hll_sketch_agg(value, _HLL_LOG_REGISTERS),
        lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch)),
    )


def approx_percentiles(value: Column, percentiles: Sequence[int]) -> SketchAggregate:
    """Estimate percentiles of a double column as an array of values that occur in the input."""
    return SketchAggregate(
        F.kll_sketch_agg_double(value, _KLL_SIZE),
        lambda sketch: F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double(sketch), _percents_to_fractions(percentiles)
        ),
    )


def approx_integer_percentiles(
    value: Column, percentiles: Sequence[int]
) -> SketchAggregate:
    """Estimate percentiles of a bigint column, avoiding the precision loss of a cast to double."""
    return SketchAggregate(
        F.kll_sketch_agg_bigint(value, _KLL_SIZE),
        lambda sketch: F.kll_sketch_get_quantile_bigint(
            F.kll_merge_agg_bigint(sketch), _percents_to_fractions(percentiles)
        ),
    )


def aggregate_sketches(
    df: DataFrame, keys: Sequence[str], **aggregates: SketchAggregate
) -> DataFrame:
    """Return one row per key, with its exact ``n_rows`` and the named sketch estimates."""
    sketches = (agg.sketch.alias(name) for name, agg in aggregates.items())
    estimates = (
        agg.finish(F.col(name)).alias(name) for name, agg in aggregates.items()
    )
    return (
        df.groupBy(*keys, F.spark_partition_id() % _N_FIRST_MERGES)
        .agg(F.count("*").alias("n_rows"), *sketches)
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def _percents_to_fractions(percents: Sequence[int]) -> Column:
    return F.lit([percent / 100 for percent in percents])
