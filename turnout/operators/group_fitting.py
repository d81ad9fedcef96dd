"""Fit one model per group of rows, in parallel.

Spark ML would need a series of jobs for every model. Instead, groups are split by size. Each small
group is fitted in memory in a single task. Large groups are fitted together with one distributed
aggregation per Newton step, so no task ever holds an entire large group.

The objective is the same as in ``fitting``.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.functions.numeric import sigmoid, total_log_loss
from turnout.model import REG_PARAM
from turnout.operators.examples import sum_label_counts
from turnout.operators.joins import cross_join_small
from turnout.operators.newton import NewtonOptimizer
from turnout.schemas import FEATURE_COLUMNS
from turnout.session import cached, create_literal_df, materialize

MAX_TASK_ROWS = 1_000_000

_FITTED_SCHEMA = """
    penalty double, n_examples bigint, n_yes bigint, coef_lat double, coef_lon double,
    intercept double, log_loss double
"""
_TRIALS_SCHEMA = """
    search_no int, group_no int, mean array<double>, scale array<double>, trial array<double>
"""


def fit_groups(
    counts: DataFrame,
    keys: Sequence[str],
    penalties: Sequence[float] = (REG_PARAM,),
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Fit one model per group and penalty, skipping groups that have only one class.

    ``counts`` is the output of ``count_labels_by_location``. The keys must not be null. The result
    has the keys, ``penalty``, ``n_examples``, ``n_yes``, the three parameters and ``log_loss``.
    """
    spark, keys = counts.sparkSession, list(keys)
    df = materialize(counts.select(*keys, *FEATURE_COLUMNS, "n_pos", "n_neg"))
    key_schema = df.select(*keys).schema.toNullable()
    schema = StructType([*key_schema, *StructType.fromDDL(_FITTED_SCHEMA)])

    # Collects at most one row per max_task_rows input rows.
    large_stats = (
        _compute_group_stats(df, keys).where(F.col("n_rows") > max_task_rows).collect()
    )
    if not large_stats:
        return _fit_in_tasks(df, keys, penalties, schema)
    large_keys = create_literal_df(
        spark,
        [(*group.key, group_no) for group_no, group in enumerate(large_stats)],
        f"{key_schema.toDDL()}, group_no int",
    )
    large_df = df.join(large_keys, keys).select(
        "group_no", *FEATURE_COLUMNS, "n_pos", "n_neg"
    )
    groups = {tuple(row.key): _Group.of(row) for row in large_stats}
    fits = _fit_distributed(
        large_df, groups, penalties, lambda df, trials: df.join(trials, "group_no")
    )
    large_fits = create_literal_df(spark, fits, schema)
    small_fits = _fit_in_tasks(
        df.join(large_keys, keys, "left_anti"), keys, penalties, schema
    )
    return small_fits.unionByName(large_fits)


def fit_expanding_window(counts: DataFrame, period_col: str) -> DataFrame:
    """Like ``fit_groups``, but each period's model is fitted to the counts of all earlier periods.

    ``counts`` is read once per Newton step and should be materialized. Tasks add each row's terms
    to the partial sums of all later models, so rows are never stored or shuffled once per model.
    Only a few aggregates per period are collected.
    """
    period_stats = (
        _compute_group_stats(counts, [period_col]).orderBy(period_col).collect()
    )
    cumulative_stats = itertools.accumulate(map(_Group.of, period_stats))
    groups = {
        tuple(row.key): prior for row, prior in zip(period_stats[1:], cumulative_stats)
    }
    key_schema = counts.select(period_col).schema.toNullable().toDDL()
    period_rows = [(*row.key, period_no) for period_no, row in enumerate(period_stats)]
    periods = create_literal_df(
        counts.sparkSession, period_rows, f"{key_schema}, period_no int"
    )
    fits = _fit_distributed(
        counts.join(periods, period_col),
        groups,
        [REG_PARAM],
        lambda df, trials: cross_join_small(df, trials).where("period_no <= group_no"),
    )
    return create_literal_df(
        counts.sparkSession, fits, f"{key_schema}, {_FITTED_SCHEMA}"
    )


@dataclass(frozen=True)
class _Group:
    """A group's label counts and each feature's mean, sum of squared deviations and range."""

    n_pos: int
    n_neg: int
    mean: Sequence[float]
    squared_deviations: Sequence[float]
    lowest: Sequence[float]
    highest: Sequence[float]

    @classmethod
    def of(cls, stats: Row) -> "_Group":
        return cls(*(stats[field.name] for field in fields(cls)))

    def __add__(self, other: "_Group") -> "_Group":
        n_self = self.n_pos + self.n_neg
        n_other = other.n_pos + other.n_neg
        delta = np.subtract(other.mean, self.mean)
        weight = n_other / (n_self + n_other)
        return _Group(
            self.n_pos + other.n_pos,
            self.n_neg + other.n_neg,
            self.mean + delta * weight,
            np.add(self.squared_deviations, other.squared_deviations)
            + delta**2 * n_self * weight,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    @property
    def scale(self) -> np.ndarray:
        """Factors that standardise features as ``(x - mean) * scale``; 0 for a constant feature."""
        varies = np.less(self.lowest, self.highest) & (
            np.asarray(self.squared_deviations) > 0
        )
        variance = np.where(varies, self.squared_deviations, np.inf) / (
            self.n_pos + self.n_neg - 1
        )
        return 1 / np.sqrt(variance)

    def new_search(self, penalty: float) -> NewtonOptimizer:
        return NewtonOptimizer(self.n_pos, self.n_neg, penalty)

    def fitted(self, optimizer: NewtonOptimizer) -> tuple:
        """Return the optimizer's result as a ``_FITTED_SCHEMA`` row, rescaled to raw degrees."""
        coefficients = optimizer.best[:2] * self.scale
        intercept = optimizer.best[2] - coefficients @ self.mean
        n_examples = self.n_pos + self.n_neg
        return (
            optimizer.penalty,
            n_examples,
            self.n_pos,
            *coefficients,
            intercept,
            optimizer.loss,
        )


def _fit_in_tasks(
    df: DataFrame, keys: list[str], penalties: Sequence[float], schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def fit_group(key: tuple, counts: pa.Table) -> pa.Table:
        key_values = [scalar.as_py() for scalar in key]
        records = [
            dict(zip(arrow_schema.names, (*key_values, *fit), strict=True))
            for fit in _fit_in_memory(counts, penalties)
        ]
        return pa.Table.from_pylist(records, arrow_schema)

    return df.groupBy(*keys).applyInArrow(fit_group, schema)


def _fit_in_memory(counts: pa.Table, penalties: Sequence[float]) -> Iterator[tuple]:
    n_pos = counts["n_pos"].to_numpy()
    n_neg = counts["n_neg"].to_numpy()
    if not (n_pos.any() and n_neg.any()):
        return
    row_weights = n_pos + n_neg
    n_examples = n_pos.sum() + n_neg.sum()
    x = np.stack([counts[name].to_numpy() for name in FEATURE_COLUMNS])
    mean = (x * row_weights).sum(axis=1) / n_examples
    centred = x - mean[:, None]
    squared_deviations = (centred**2 * row_weights).sum(axis=1)
    group = _Group(
        int(n_pos.sum()), int(n_neg.sum()), mean, squared_deviations, x.min(1), x.max(1)
    )
    z = np.vstack([centred * group.scale[:, None], np.ones(len(row_weights))])
    for optimizer in map(group.new_search, penalties):
        while not optimizer.done:
            margin = optimizer.trial @ z
            loss_if_positive = np.logaddexp(0, -margin)
            p = np.exp(-loss_if_positive)
            optimizer.update(
                (row_weights * loss_if_positive + n_neg * margin).sum() / n_examples,
                z @ (row_weights * p - n_pos) / n_examples,
                (z * (row_weights * p * (1 - p))) @ z.T / n_examples,
            )
        yield group.fitted(optimizer)


def _compute_group_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    row_weight = F.col("n_pos") + F.col("n_neg")
    features = [F.col(name) for name in FEATURE_COLUMNS]
    means = [F.sum(row_weight * x) / F.sum(row_weight) for x in features]
    squared_deviations = [
        F.sum(row_weight * x * x) - F.sum(row_weight) * mean * mean
        for x, mean in zip(features, means, strict=True)
    ]
    return df.groupBy(*keys).agg(
        F.struct(*keys).alias("key"),
        F.count("*").alias("n_rows"),
        *sum_label_counts(),
        F.array(*means).alias("mean"),
        F.array(*squared_deviations).alias("squared_deviations"),
        F.array(*map(F.min, features)).alias("lowest"),
        F.array(*map(F.max, features)).alias("highest"),
    )


def _fit_distributed(
    df: DataFrame,
    groups_by_key: dict[tuple, _Group],
    penalties: Sequence[float],
    join_trials: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[tuple]:
    """Fit groups across the cluster. ``join_trials`` joins rows to their trials by ``group_no``."""
    keys = list(groups_by_key)
    groups = list(groups_by_key.values())
    optimizers = [
        (group_no, group.new_search(penalty))
        for group_no, group in enumerate(groups)
        if group.n_pos and group.n_neg
        for penalty in penalties
    ]
    with cached(df):
        while trials := [
            (
                search_no,
                group_no,
                groups[group_no].mean,
                groups[group_no].scale,
                optimizer.trial,
            )
            for search_no, (group_no, optimizer) in enumerate(optimizers)
            if not optimizer.done
        ]:
            joined_df = join_trials(
                df, create_literal_df(df.sparkSession, trials, _TRIALS_SCHEMA)
            )
            for search_no, loss, gradient, hessian in _evaluate_trials(
                joined_df
            ).collect():
                _, optimizer = optimizers[search_no]
                optimizer.update(loss, np.array(gradient), np.reshape(hessian, (3, 3)))
    return [(*keys[i], *groups[i].fitted(optimizer)) for i, optimizer in optimizers]


def _evaluate_trials(joined_df: DataFrame) -> DataFrame:
    """Compute the mean loss, gradient and Hessian at each optimizer's trial point in one pass."""
    scored_df = (
        joined_df.withColumn("z_lat", F.expr("(group_lat - mean[0]) * scale[0]"))
        .withColumn("z_lon", F.expr("(group_lon - mean[1]) * scale[1]"))
        .withColumn("margin", F.expr("trial[0] * z_lat + trial[1] * z_lon + trial[2]"))
        .withColumns(
            {"p": sigmoid(F.col("margin")), "n": F.col("n_pos") + F.col("n_neg")}
        )
    )
    z = ("z_lat", "z_lon", "1")
    loss = total_log_loss(F.col("margin"), F.col("n_pos"), F.col("n_neg"))
    return scored_df.groupBy("search_no").agg(
        F.sum(loss) / F.sum("n"),
        F.array(*(F.expr(f"sum((n * p - n_pos) * {a}) / sum(n)") for a in z)),
        F.array(
            *(
                F.expr(f"sum(n * p * (1 - p) * {a} * {b}) / sum(n)")
                for a in z
                for b in z
            )
        ),
    )
