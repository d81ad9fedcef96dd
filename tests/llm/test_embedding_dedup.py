import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.checks import assert_same_rows
from tests.llm.corpora import compute_expected_components
from turnout.llm.embedding_dedup import CellConfig, find_near_duplicate_vectors
from turnout.session import create_literal_df


def make_embeddings_df(spark, rows: list[tuple]):
    df = create_literal_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    return df.withColumns(
        {name: F.lit("clash") for name in ("cell", "n_links", "digest")}
    )


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(
    "cells", [CellConfig(), CellConfig(points_per_cell=40, probes=9, block_points=30)]
)
def test_edges_match_brute_force_when_all_cells_are_probed(spark, cells):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 16))
    vectors = [
        make_vector_at_cosine(centroids[n % 12], rng.uniform(0.9, 1), rng) * (1 + n)
        for n in range(300)
    ]
    vectors = np.array(vectors + [vectors[0]] * 150)
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = compute_expected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), 0.93, cells),
        expected,
    )


def test_high_recall_and_no_false_positives_at_threshold_with_many_cells(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(3000, 64))
    neighbours = [
        make_vector_at_cosine(x, 0.9301 if n % 3 else 0.9299, rng)
        for n, x in enumerate(originals)
    ]
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate([*originals, *neighbours])
    ]
    actual = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), 0.93, CellConfig(points_per_cell=60)
    )
    dropped = actual.filter("NOT kept").collect()
    assert all(
        row.vec_id % 3 and row.component_id == row.vec_id - 3000 for row in dropped
    )
    assert len(dropped) >= 0.99 * 2000


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows] + [(None, 0, None, True)]
    rows += [
        (None, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        *[(30, [1e-300, 1e-300], 1)] * 2,
    ]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)), expected
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
