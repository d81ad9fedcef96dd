"""Classifier chain of sparse logistic models that use earlier models' probabilities as features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 60
_TOLERANCE = 1e-3


class TermMatrix(NamedTuple):
    """Sparse binary document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    n_columns: int


@dataclass(frozen=True)
class TrainingConfig:
    """Number of folds for out-of-fold predictions, and the elastic-net penalties."""

    n_folds: int = 3
    l1_penalty: float = 0.02
    l2_penalty: float = 0.02


@dataclass(frozen=True)
class BinaryClassifier:
    intercept: float
    earlier_weights: np.ndarray
    term_weights: np.ndarray

    def probability(self, terms: TermMatrix, earlier_probs: np.ndarray) -> np.ndarray:
        term_scores = np.bincount(
            terms.rows, self.term_weights[terms.columns], terms.n_rows
        )
        return _sigmoid(
            self.intercept + earlier_probs @ self.earlier_weights + term_scores
        )


def predict_chain(classifiers: list[BinaryClassifier], terms: TermMatrix) -> np.ndarray:
    """Return predicted probabilities, with one row per document and one column per classifier."""
    probabilities = np.zeros((terms.n_rows, len(classifiers)))
    for index, classifier in enumerate(classifiers):
        probabilities[:, index] = classifier.probability(
            terms, probabilities[:, :index]
        )
    return probabilities


def fit_chain(
    terms: TermMatrix, labels: np.ndarray, config: TrainingConfig
) -> list[BinaryClassifier]:
    """Fit one classifier per label column (0, 1, or NaN if unknown). Rows must be pre-shuffled.

    Each classifier is trained on the out-of-fold predictions of the earlier ones, because in-sample
    predictions would look more reliable than they are on unseen documents.
    """
    folds = np.arange(terms.n_rows) % config.n_folds
    out_of_fold = np.zeros(labels.shape)
    classifiers = []
    for index, targets in enumerate(labels.T):
        earlier_probs = out_of_fold[:, :index]
        has_label = ~np.isnan(targets)
        classifiers.append(
            _fit_classifier(terms, earlier_probs, targets == 1, has_label, config)
        )
        for fold in range(config.n_folds if index + 1 < labels.shape[1] else 0):
            is_holdout = folds == fold
            classifier = _fit_classifier(
                terms, earlier_probs, targets == 1, has_label & ~is_holdout, config
            )
            out_of_fold[is_holdout, index] = classifier.probability(
                terms, earlier_probs
            )[is_holdout]
    return classifiers


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _select_predictive_terms(
    terms: TermMatrix, is_positive: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Return the sorted column indices of terms that predict the positive class.

    Terms are selected by a lower confidence bound on their smoothed precision. Negatively
    correlated terms are excluded so that adding benign text cannot cancel out toxic content.
    """
    doc_freq, n_positive = (
        np.bincount(terms.columns[row_mask[terms.rows]], minlength=terms.n_columns)
        for row_mask in (is_train, is_train & is_positive)
    )
    base_rate = is_positive[is_train].sum() / max(is_train.sum(), 1)
    precision = (n_positive + 2 * base_rate) / (doc_freq + 2)
    lower_bound = precision - np.sqrt(precision * (1 - precision) / (doc_freq + 3))
    return np.flatnonzero((lower_bound > min(2 * base_rate, 0.6)) & (n_positive > 1))


def _fit_classifier(
    terms: TermMatrix,
    earlier_probs: np.ndarray,
    is_positive: np.ndarray,
    is_train: np.ndarray,
    config: TrainingConfig,
) -> BinaryClassifier:
    """Fit by coordinate descent with Newton steps. All weights but the intercept are non-negative.

    The L1 penalty selects among the predictive terms. Each sweep computes all their gradients at
    once and updates only the active set: terms with a positive weight or whose negative gradient
    exceeds the penalty.
    """
    selected_terms = _select_predictive_terms(terms, is_positive, is_train)
    entries = np.flatnonzero(
        np.isin(terms.columns, selected_terms) & is_train[terms.rows]
    )
    entries = entries[np.argsort(terms.columns[entries], kind="stable")]
    entry_rows = terms.rows[entries]
    entry_columns = terms.columns[entries]
    rows_by_term = np.split(entry_rows, np.searchsorted(entry_columns, selected_terms))[
        1:
    ]
    train_rows = np.flatnonzero(is_train)
    features = [
        (train_rows, 1.0),
        *((train_rows, column[train_rows]) for column in earlier_probs.T),
        *((rows, 1.0) for rows in rows_by_term),
    ]

    term_offset = 1 + earlier_probs.shape[1]
    weights = np.zeros(len(features))
    margins = np.zeros(terms.n_rows)
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        errors = _sigmoid(margins) - is_positive
        gradients = np.bincount(entry_columns, errors[entry_rows], terms.n_columns)[
            selected_terms
        ]
        is_active = (weights[term_offset:] > 0) | (gradients < -config.l1_penalty)
        for index in [*range(term_offset), *(term_offset + np.flatnonzero(is_active))]:
            rows, values = features[index]
            probs = _sigmoid(margins[rows])
            errors = probs - is_positive[rows]
            gradient = np.sum(errors * values) + config.l2_penalty * weights[index]
            hessian = np.sum(probs * (1 - probs) * values**2) + config.l2_penalty
            penalty, min_step = (
                (config.l1_penalty, -weights[index]) if index else (0, -1)
            )
            step = min(max(-(gradient + penalty) / hessian, min_step, -1), 1)
            weights[index] += step
            margins[rows] += step * values
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break

    term_weights = np.zeros(terms.n_columns)
    earlier_weights, term_weights[selected_terms] = np.split(
        weights[1:], [earlier_probs.shape[1]]
    )
    return BinaryClassifier(float(weights[0]), earlier_weights, term_weights)
