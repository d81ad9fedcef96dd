"""Ranking metrics: the ROC curve, ROC AUC and the area under the precision-recall curve.

Each input row has a ``margin`` and the label counts ``n_pos`` and ``n_neg``. Results are grouped
by the ``by`` columns.

Ranking needs cumulative sums in margin order, but one window partition per model would pull all of
its margins into one task. The distinct margins are therefore bucketed into ranges of about equal
size. One window runs within each range, and a second one over the per-range totals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turnout.operators.examples import sum_label_counts
from turnout.operators.joins import with_range_bucket
from turnout.session import materialize

METRIC_NAME = "areaUnderROC"
LARGER_IS_BETTER = True

ROWS_PER_RANGE = 200_000
_MAX_RANGES = 20_000

# Approximate ranking groups margins into log-scale bins with a relative width of about 0.1%.
_BINS_PER_LOG_UNIT = 1024
_LOG_OF_SMALLEST_DOUBLE = -745.0


def compute_area_under_roc(
    counts: DataFrame, by: Sequence[str], rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the exact ``auc``, which is null unless both labels occur.

    AUC is the fraction of (positive, negative) pairs that are concordant, with ties counting half.
    Pairs are counted as doubles because the count can overflow a 64-bit integer.
    """
    n_pos = F.col("n_pos").cast("double")
    n_neg = F.col("n_neg")
    cumulative_negatives = F.sum(n_neg).over(
        _cumulative_window([*by, "range_no"], F.asc("margin"))
    )
    range_totals = (
        _aggregate_by_margin(counts, by, rows_per_range)
        .withColumn("pairs_won", n_pos * (cumulative_negatives - n_neg / 2))
        .groupBy(*by, "range_no")
        .agg(*sum_label_counts(), F.sum("pairs_won").alias("pairs_won"))
    )
    return _compute_auc_from_ranges(range_totals, by)


def estimate_area_under_roc(
    counts: DataFrame, by: Sequence[str], centre: Column, max_width: float = 0.01
) -> DataFrame:
    """Estimate ``auc`` with bounds ``auc_low`` and ``auc_high`` at most ``max_width`` apart.

    Margins are binned on a logarithmic scale around ``centre``, so only bins are shuffled and
    sorted. The only uncertainty comes from pairs in the same bin that are not known ties. Groups
    whose margins fall into so few bins that the bounds are too wide fall back to the exact AUC.
    """
    distance = F.col("margin") - centre
    log_bin = F.ceil(
        (F.log(F.abs(distance)) - _LOG_OF_SMALLEST_DOUBLE) * _BINS_PER_LOG_UNIT
    )
    bin_index = F.coalesce(F.signum(distance) * log_bin, F.lit(0.0))
    n_pairs = F.sum("n_pos").cast("double") * F.sum("n_neg")
    known_ties = F.when(F.min("margin") == F.max("margin"), n_pairs).otherwise(
        F.sum(F.col("n_pos").cast("double") * F.col("n_neg"))
    )
    bins = counts.groupBy(*by, bin_index.alias("range_no")).agg(
        *sum_label_counts(),
        (n_pairs / 2).alias("pairs_won"),
        (n_pairs - known_ties).alias("undecided"),
    )
    width = F.try_divide(F.sum("undecided"), n_pairs).alias("width")
    estimates = materialize(_compute_auc_from_ranges(bins, by, width))

    exceeds_max_width = F.coalesce(F.col("width") > max_width, F.lit(False))
    fallback_groups = estimates.filter(exceeds_max_width).select(*by)
    if not fallback_groups.isEmpty():
        exact_auc = compute_area_under_roc(
            counts.join(fallback_groups, list(by), "left_semi"), by
        )
        estimates = estimates.filter(~exceeds_max_width).unionByName(
            exact_auc.withColumn("width", F.lit(0.0))
        )
    return estimates.withColumns(
        {
            "auc_low": F.col("auc") - F.least(F.col("width") / 2, F.col("auc")),
            "auc_high": F.col("auc") + F.least(F.col("width") / 2, 1 - F.col("auc")),
        }
    ).drop("width")


def roc_points(
    counts: DataFrame, by: Sequence[str], rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Return one ROC point per distinct margin, numbered by ``point_no`` from highest to lowest.

    ``true_pos`` and ``false_pos`` count the examples at or above the margin, and ``tpr`` and
    ``fpr`` are the corresponding rates. The ``by`` columns must not be null.
    """
    margins = _aggregate_by_margin(counts, by, rows_per_range).withColumn(
        "n_points", F.lit(1)
    )
    running_totals = {"point_no": "n_points", "true_pos": "n_pos", "false_pos": "n_neg"}

    range_window = _cumulative_window(by, F.desc("range_no"))
    group_window = Window.partitionBy(*by)
    range_offsets = (
        margins.groupBy(*by, "range_no")
        .agg(*sum_label_counts(), F.sum("n_points").alias("n_points"))
        .select(
            *by,
            "range_no",
            F.sum("n_pos").over(group_window).alias("all_pos"),
            F.sum("n_neg").over(group_window).alias("all_neg"),
            *(
                (F.sum(count_col).over(range_window) - F.col(count_col)).alias(
                    total_col
                )
                for total_col, count_col in running_totals.items()
            ),
        )
    )
    margin_window = _cumulative_window([*by, "range_no"], F.desc("margin"))
    return (
        margins.join(range_offsets, [*by, "range_no"])
        .withColumns(
            {
                total_col: F.col(total_col) + F.sum(count_col).over(margin_window)
                for total_col, count_col in running_totals.items()
            }
        )
        .withColumn("tpr", F.try_divide("true_pos", "all_pos"))
        .withColumn("fpr", F.try_divide("false_pos", "all_neg"))
        .drop("range_no", "n_points")
    )


def area_under_pr(
    counts: DataFrame, by: Sequence[str], rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Compute ``area_under_pr`` by the trapezoidal rule, and the random baseline ``yes_rate``.

    The curve starts at recall 0 with the precision of its first point.
    """
    precision = F.expr("true_pos / (true_pos + false_pos)")
    previous_precision = F.expr(
        "try_divide(true_pos - n_pos, true_pos + false_pos - n_pos - n_neg)"
    )
    mean_height = (precision + F.coalesce(previous_precision, precision)) / 2
    return (
        roc_points(counts, by, rows_per_range)
        .groupBy(*by)
        .agg(
            F.try_divide(F.sum(F.col("n_pos") * mean_height), F.sum("n_pos")).alias(
                "area_under_pr"
            ),
            F.expr("sum(n_pos) / sum(n_pos + n_neg)").alias("yes_rate"),
        )
    )


def _cumulative_window(by: Sequence[str], order: Column) -> WindowSpec:
    frame = (Window.unboundedPreceding, Window.currentRow)
    return Window.partitionBy(*by).orderBy(order).rowsBetween(*frame)


def _aggregate_by_margin(
    counts: DataFrame, by: Sequence[str], rows_per_range: int
) -> DataFrame:
    """Sum label counts per margin and assign ``range_no`` buckets in ascending margin order."""
    margins = materialize(counts.groupBy(*by, "margin").agg(*sum_label_counts()))
    n_ranges = min(math.ceil(margins.count() / rows_per_range), _MAX_RANGES)
    quantile_probs = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = (
        margins.approxQuantile("margin", quantile_probs, 0.5 / n_ranges)
        if quantile_probs
        else []
    )
    return with_range_bucket(margins, "margin", boundaries)


def _compute_auc_from_ranges(
    range_totals: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``auc`` by adding cross-range concordant pairs to the within-range ``pairs_won``."""
    negatives_below = F.sum("n_neg").over(
        _cumulative_window(by, F.asc("range_no"))
    ) - F.col("n_neg")
    concordant_pairs = (
        F.col("pairs_won") + F.col("n_pos").cast("double") * negatives_below
    )
    auc = F.try_divide(
        F.sum("pairs_won"), F.sum("n_pos").cast("double") * F.sum("n_neg")
    )
    return (
        range_totals.withColumn("pairs_won", concordant_pairs)
        .groupBy(*by)
        .agg(*sum_label_counts(), auc.alias("auc"), *extra_aggs)
    )
