"""Batch-by-batch gradient descent for online learning.

Spark first aggregates each batch into label counts per location and caches them. Each step is then
one aggregation over those counts. The sums use fixed-point arithmetic, where addition is exact, so
the weights do not depend on partitioning or task completion order.

A coordinate such as 1e999 parses as infinity and would corrupt the weights in a single step. Such
points are still counted and scored, but are excluded from gradients and losses.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.examples import has_finite_location, count_labels_by_location
from turnout.schemas import FEATURE_COLUMNS
from turnout.session import cached

_MARGIN = "intercept + w_lat * group_lat + w_lon * group_lon"
PREDICTS_POSITIVE = f"nanvl({_MARGIN}, 0D) > 0"

_SUM_BITS = 61
_SLICES_PER_TASK = 8
_SHORT_JOB_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

STEPS_SCHEMA = """
    batch_ms bigint, step int, w_lat double, w_lon double, n_steps int, n_points bigint,
    n_yes bigint, true_pos bigint, false_pos bigint, n_wrong bigint, total_points bigint,
    total_wrong bigint, adapted_loss double, frozen_loss double
"""


class GradientStep(NamedTuple):
    """A ``STEPS_SCHEMA`` row: the weights after one step, plus the metrics of its batch.

    The counts describe the predictions written for the batch and are included in the running
    totals. ``adapted_loss`` uses the pre-batch weights and ``frozen_loss`` the initial weights.
    """

    batch_ms: int
    step: int
    w_lat: float
    w_lon: float
    n_steps: int
    n_points: int
    n_yes: int
    true_pos: int
    false_pos: int
    n_wrong: int
    total_points: int
    total_wrong: int
    adapted_loss: float
    frozen_loss: float


class Weights(NamedTuple):
    """Online model parameters. Training updates the two weights; the intercept stays fixed."""

    w_lat: float = 0.0
    w_lon: float = 0.0
    intercept: float = 0.0


class BatchMetrics(NamedTuple):
    """Evaluation metrics for one batch, predicting 1 where the margin is positive."""

    n_points: int
    n_yes: int
    true_pos: int
    false_pos: int
    log_loss: float

    @property
    def n_wrong(self) -> int:
        return self.false_pos + self.n_yes - self.true_pos


def create_short_job_session(spark: SparkSession) -> SparkSession:
    """Copy a session and tune it for short jobs, where query planning costs more than it saves."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (inherited_conf | _SHORT_JOB_CONF).items():
        session.conf.set(key, value)
    return session


@contextmanager
def counted(points: DataFrame, n_tasks: int) -> Iterator["Batch"]:
    """Yield a cached ``Batch``. Read ``points`` in a session from ``create_short_job_session``."""
    slice_no = F.pmod(F.hash(*FEATURE_COLUMNS), _SLICES_PER_TASK * n_tasks)
    counts = count_labels_by_location(points).withColumns(
        {"is_finite": has_finite_location(), "slice_no": slice_no}
    )
    points.sparkSession.conf.set("spark.sql.shuffle.partitions", n_tasks)
    with cached(counts.repartition(n_tasks, "slice_no")) as partitioned_counts:
        yield Batch(partitioned_counts)


class Batch:
    """Cached label counts per location for one batch.

    The counts are partitioned by ``slice_no``, so aggregating by it takes one stage and no shuffle.
    """

    def __init__(self, counts: DataFrame):
        self._spark = counts.sparkSession
        counts.createOrReplaceTempView("batch_counts")
        self.n_points, self.n_yes, self._n_finite, *max_abs_values = counts.selectExpr(
            "sum(n_pos + n_neg)",
            "sum(n_pos)",
            "greatest(sum(n_pos + n_neg) FILTER (WHERE is_finite), 1)",
            *(
                f"greatest(max(abs({name})) FILTER (WHERE is_finite), 1D)"
                for name in FEATURE_COLUMNS
            ),
        ).collect()[0]
        # Each term is split into integer and fractional parts, scaled so neither sum overflows.
        self._units = [
            math.ldexp(1, _SUM_BITS - math.frexp(value)[1]) for value in max_abs_values
        ]
        self._fractions = 2 ** (_SUM_BITS - self._n_finite.bit_length())

    def gradient(self, weights: Weights) -> list[float]:
        error = f"((n_pos + n_neg) / (1 + exp(-({_MARGIN}))) - n_pos) / n_finite"
        terms = [
            f"try_cast({error} * ({name} * {name}_units) {suffix} AS bigint)"
            for name in FEATURE_COLUMNS
            for suffix in ("", "% 1 * fractions")
        ]
        sums = self._sums(weights, terms, "is_finite")
        return [
            (int_part * self._fractions + frac_part) / self._fractions / scale
            for int_part, frac_part, scale in zip(sums[::2], sums[1::2], self._units)
        ]

    def assess(self, weights: Weights) -> BatchMetrics:
        softplus = f"greatest({_MARGIN}, 0D) + log1p(exp(-abs({_MARGIN})))"
        loss = f"((n_pos + n_neg) * ({softplus}) - n_pos * ({_MARGIN})) / n_finite"
        positives = (
            f"if({PREDICTS_POSITIVE}, {name}, 0)" for name in ("n_pos", "n_neg")
        )
        sums = self._sums(weights, [*positives, f"if(is_finite, {loss}, 0D)"], "true")
        return BatchMetrics(self.n_points, self.n_yes, *sums)

    def _sums(self, weights: Weights, terms: list[str], condition: str) -> list:
        params = weights._asdict() | {
            "n_finite": self._n_finite,
            "fractions": self._fractions,
        }
        params |= {
            f"{name}_units": scale for name, scale in zip(FEATURE_COLUMNS, self._units)
        }
        # Plain literals are inlined in the generated code, forcing a recompile at every step.
        params_sql = ", ".join(f"double('{value!r}')" for value in params.values())
        partial_sums = self._spark.sql(
            f"""SELECT {", ".join(f"sum({term}) AS total" for term in terms)}
            FROM batch_counts LATERAL VIEW inline(array(struct({params_sql}))) AS {", ".join(params)}
            WHERE {condition} GROUP BY slice_no"""
        ).collect()
        return [sum(row[i] or 0 for row in partial_sums) for i in range(len(terms))]


@dataclass(frozen=True)
class GradientDescent:
    """Gradient descent where step ``i`` subtracts ``step_size / sqrt(i)`` times the mean gradient.

    From the second step on, a batch stops early once the update norm falls below
    ``tolerance * max(|weights|, 1)``. The defaults match MLlib's streaming logistic regression.
    """

    step_size: float = 0.1
    max_steps: int = 50
    tolerance: float = 0.001

    def descend(self, batch: Batch, weights: Weights) -> list[Weights]:
        """Run gradient descent on a batch and return the weights after each step."""
        history = []
        for step in range(1, self.max_steps + 1):
            delta_lat, delta_lon = (
                self.step_size / math.sqrt(step) * grad
                for grad in batch.gradient(weights)
            )
            weights = Weights(
                weights.w_lat - delta_lat, weights.w_lon - delta_lon, weights.intercept
            )
            history.append(weights)
            tolerance_scale = max(math.hypot(weights.w_lat, weights.w_lon), 1.0)
            if (
                step > 1
                and math.hypot(delta_lat, delta_lon) < self.tolerance * tolerance_scale
            ):
                break
        return history


@dataclass(frozen=True)
class Learner:
    """Configuration and current state of the online learner."""

    rule: GradientDescent
    predict_first: bool
    start_weights: Weights
    weights: Weights
    total_points: int = 0
    total_wrong: int = 0

    def steps_on(self, batch_ms: int, batch: Batch) -> list[GradientStep]:
        adapted_metrics = batch.assess(self.weights)
        frozen_metrics = batch.assess(self.start_weights)
        history = self.rule.descend(batch, self.weights)
        output_metrics = (
            adapted_metrics if self.predict_first else batch.assess(history[-1])
        )
        batch_stats = {
            "n_steps": len(history),
            "n_points": output_metrics.n_points,
            "n_yes": output_metrics.n_yes,
            "true_pos": output_metrics.true_pos,
            "false_pos": output_metrics.false_pos,
            "n_wrong": output_metrics.n_wrong,
            "total_points": self.total_points + output_metrics.n_points,
            "total_wrong": self.total_wrong + output_metrics.n_wrong,
            "adapted_loss": adapted_metrics.log_loss,
            "frozen_loss": frozen_metrics.log_loss,
        }
        return [
            GradientStep(batch_ms, step, weights.w_lat, weights.w_lon, **batch_stats)
            for step, weights in enumerate(history, start=1)
        ]

    def after(self, step: GradientStep) -> "Learner":
        return replace(
            self,
            weights=self.weights._replace(w_lat=step.w_lat, w_lon=step.w_lon),
            total_points=step.total_points,
            total_wrong=step.total_wrong,
        )
