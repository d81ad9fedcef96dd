import math
import zlib

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from turnout.llm import plans
from turnout.llm.quality import (
    STATISTIC_NAMES,
    compute_document_statistics,
    fit_quality,
    score_quality,
)
from turnout.session import create_literal_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_match_hand_computed_values(spark):
    docs = documents(
        spark, [(0, "A cat"), (1, "A cat, a cat sat.\nno no #1"), (2, "#1")], 1
    )
    values = dict(compute_document_statistics(docs).collect())[1]
    sizes = np.exp(values[:3])
    fractions = np.sin(values[3:]) ** 2
    assert sizes == pytest.approx([9, 3, 3])
    assert fractions == pytest.approx(
        [*[1 / 26] * 3, 6 / 8, 1 / 8, 1 / 8, 1 / 2, 1 / 8, 2 / 8, 0]
    )


def test_scores_match_regularised_qda_formula(spark):
    rng = np.random.default_rng(0)
    n_features = len(STATISTIC_NAMES)
    classes = [
        rng.normal(0.2, 1.3, (60, n_features)),
        rng.normal(0, 1, (140, n_features)),
    ]
    points = np.concatenate(classes)
    df = create_literal_df(
        spark, list(enumerate(points)), "doc_id long, statistics array<double>"
    )
    labels = create_literal_df(
        spark, [(doc_id, int(doc_id >= 60)) for doc_id in range(200)], LABELS_SCHEMA
    )
    model = fit_quality(df, labels, pooling=0.1, ridge=0.05)

    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    pooled = 0.3 * covariances[0] + 0.7 * covariances[1]
    densities = []
    for samples, covariance in zip(classes, covariances):
        shrinkage = 0.1 + 0.9 * n_features / (len(samples) + n_features)
        shrunk_cov = (
            (1 - shrinkage) * covariance
            + shrinkage * pooled
            + np.diag(0.05 * points.var(0) + 1e-6)
        )
        centred = points - samples.mean(0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(shrunk_cov), centred
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / math.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [row.score for row in score_quality(df, model).orderBy("doc_id").collect()]
    assert scores == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(
    ("labels", "constant"),
    [
        ([], 1 / 2),
        ([(8, 1), (8, 1), (9, 1), (1, None), (None, 0), (2, 0), (2, 1), (3, 7)], 3 / 4),
        ([(0, 0), (8, 1)], None),
    ],
)
def test_edge_case_rows_and_insufficient_labels(spark, labels, constant):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(50, 0), random_text(50, 1)]),
        (None, "x"),
        (5, "again"),
    ]
    statistics = compute_document_statistics(documents(spark, rows))
    model = fit_quality(statistics, create_literal_df(spark, labels, LABELS_SCHEMA))
    scores = [row.score for row in score_quality(statistics, model).collect()]
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for score in scores)
    assert constant is None or scores == pytest.approx([constant] * len(rows))


def test_empty_input(spark):
    statistics = compute_document_statistics(documents(spark, []))
    model = fit_quality(statistics, create_literal_df(spark, [(1, 1)], LABELS_SCHEMA))
    assert score_quality(statistics, model).collect() == []


def test_held_out_accuracy_on_recorded_documents(spark, corpus_dir):
    labels = plans.read_table(spark, corpus_dir, "labels")
    rows = plans.quality_scores(spark, corpus_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predicted = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0
