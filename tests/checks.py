"""Assertions, fault injection and simple, slow reference implementations for the Spark jobs."""

import io
import json
import math
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tests.made_up import TABLE_SCHEMAS, LARGEST, SMALLEST
from turnout.sources.files import Location


def run_query(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def query_rows(data_dir: str, query: str) -> list[tuple]:
    return run_query(data_dir, query)[1]


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def failing_once(place: str, n_spared: int = 0) -> Iterator[None]:
    """Fail one write whose path contains ``place``, after its files are written.

    The first ``n_spared`` matching writes succeed.
    """
    original_publishing = Location.publishing
    matched_paths = []

    @contextmanager
    def publish_with_failure(directory: Location, name: str) -> Iterator[Location]:
        with original_publishing(directory, name) as staging:
            yield staging
            if place in staging.path:
                matched_paths.append(staging.path)
                if len(matched_paths) == n_spared + 1:
                    raise OSError("crash staged by the test")

    with mock.patch.object(Location, "publishing", publish_with_failure):
        yield
    assert len(matched_paths) > n_spared


def wait_until(
    condition: Callable[[], bool], jobs: Iterable[Future], timeout: float = 120
) -> None:
    """Poll until ``condition`` holds. Fail if a background job ends or ``timeout`` seconds pass."""
    deadline = time.monotonic() + timeout
    while not condition():
        assert not [job.result() for job in jobs if job.done()]
        assert time.monotonic() < deadline
        time.sleep(0.2)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping cached blocks and shuffle output before every write."""
    original_publishing = Location.publishing
    jsc = spark.sparkContext._jsc

    def publish_after_executor_loss(directory: Location, name: str):
        spark_env = jsc.sc().env()
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_publishing(directory, name)

    with mock.patch.object(Location, "publishing", publish_after_executor_loss):
        yield


def delete_last_commit(checkpoint_dir: str) -> None:
    """Simulate a crash between writing a batch and committing it, so that Spark replays it."""
    latest = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    latest.unlink()
    latest.with_name(f".{latest.name}.crc").unlink(missing_ok=True)


def parse_message(text: str, schema: StructType) -> dict | None:
    """Parse JSON with the standard library, following the rules of ``parse_json_object``."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def coerce(value, data_type: DataType):
        match data_type, value:
            case _, None:
                return None
            case StructType(), dict():
                return {
                    f.name: coerce(value.get(f.name), f.dataType) for f in data_type
                }
            case ArrayType(), list():
                return [coerce(element, data_type.elementType) for element in value]
            case (StringType(), str()) | (BooleanType(), bool()):
                return value
            case StringType(), _:
                return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            case _, bool():
                return None
            case LongType(), int():
                return value if SMALLEST <= value <= LARGEST else None
            case DoubleType(), int() | float():
                return float(value)
        return None

    try:
        return coerce(json.loads(text, parse_constant=reject_constant), schema)
    except ValueError:
        return None


def probability(margin):
    return np.exp(-np.logaddexp(0, -np.asarray(margin, dtype=float)))


def compute_margins(
    points: np.ndarray, coef_lat: float, coef_lon: float, intercept: float
) -> np.ndarray:
    """Return the linear margin for each (latitude, longitude, label) row in ``points``."""
    return intercept + coef_lat * points[:, 0] + coef_lon * points[:, 1]


def pairwise_auc(points: np.ndarray, *model: float) -> float | None:
    scores = compute_margins(points, *model)
    positive = scores[points[:, 2] == 1]
    negative = scores[points[:, 2] == 0]
    if not (len(positive) and len(negative)):
        return None
    u_stat = sum(
        (score > negative).sum() + (score == negative).sum() / 2 for score in positive
    )
    return u_stat / len(positive) / len(negative)


def mean_loss(points: np.ndarray, *model: float) -> float:
    scores = compute_margins(points, *model)
    return float(np.mean(np.logaddexp(0, scores) - points[:, 2] * scores))


def objective(points: np.ndarray, model: tuple, penalty: float = 1e-5) -> float:
    scaled = np.array(model[:2]) * points[:, :2].std(axis=0, ddof=1)
    return (
        mean_loss(points, *model)
        + penalty * (0.1 * abs(scaled) + 0.45 * scaled**2).sum()
    )


def compute_min_objective(points: np.ndarray, penalty: float = 1e-5) -> float:
    """Minimise the objective by accelerated proximal gradient, which the library does not use."""
    mean = points[:, :2].mean(axis=0)
    std = points[:, :2].std(axis=0, ddof=1)
    std[np.ptp(points[:, :2], axis=0) == 0] = math.inf
    distinct, counts = np.unique(points, axis=0, return_counts=True)
    features = np.column_stack([(distinct[:, :2] - mean) / std, np.ones(len(distinct))])
    reg_strength = penalty * np.array([1, 1, 0])
    step = 1 / (0.75 + penalty)
    weights = lookahead = np.zeros(3)
    for i in range(1, 10_000):
        residuals = (
            counts * (probability(features @ lookahead) - distinct[:, 2]) / len(points)
        )
        updated = lookahead - step * (
            residuals @ features + 0.9 * reg_strength * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            abs(updated) - step * 0.1 * reg_strength, 0
        )
        converged = np.abs(thresholded - lookahead).max() < 1e-12
        weights, lookahead = thresholded, thresholded + (i - 1) / (i + 2) * (
            thresholded - weights
        )
        if converged:
            break
    coefficients = weights[:2] / std
    return objective(points, (*coefficients, weights[2] - coefficients @ mean), penalty)


def has_both_labels(points: np.ndarray) -> bool:
    return len(set(points[:, 2])) == 2


def assert_optimal_model(
    points: np.ndarray, model: tuple, penalty: float = 1e-5
) -> None:
    """Assert that the model minimises the objective, or is all nulls if a class is missing."""
    if has_both_labels(points):
        assert (
            objective(points, model, penalty)
            <= compute_min_objective(points, penalty) + 1e-8
        )
    else:
        assert model == (None, None, None)


def as_points(rows: Iterable) -> np.ndarray:
    return np.array([tuple(row)[:3] for row in rows], dtype=float).reshape(-1, 3)
