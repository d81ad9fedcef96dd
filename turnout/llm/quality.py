"""Quality classifier using regularised quadratic discriminant analysis on document statistics.

Good prose occupies a narrow region of the feature space, while low-quality text deviates in every
direction. Per-class covariances capture this, whereas a linear model cannot. The model is fitted to
all labelled documents, using moments aggregated on the executors.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.arrays import (
    get_bytes_and_offsets,
    iter_chunks,
    list_array,
    mix_hash,
    counts_to_offsets,
)
from turnout.llm.tables import select_id_and_text
from turnout.llm.words import LOWER_CASE, TokenizedTexts

STATISTIC_NAMES = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "upper_case_bytes",
    "digit_bytes",
    "symbol_bytes",
    "short_words",
    "sentence_ends",
    "clause_ends",
    "unfinished_lines",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
)

_BYTE_CLASSES = (string.ascii_uppercase, string.digits, "!#$%&*+/<=>@[\\]^_`{|}~")
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class Gaussian:
    log_prior: float
    mean: np.ndarray
    cholesky_factor: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.cholesky_factor).T

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self._whitening).sum(
            axis=1
        )
        return (
            self.log_prior
            - np.log(np.diag(self.cholesky_factor)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, statistics`` for every row, with values in ``STATISTIC_NAMES`` order.

    Sizes use a log transform and proportions an arcsine square root transform, which brings them
    closer to a normal distribution. All values are finite, even for null and empty texts.
    """
    return select_id_and_text(docs).mapInArrow(
        _compute_batch_statistics, "doc_id long, statistics array<double>"
    )


def fit_quality(
    statistics: DataFrame, labels: DataFrame, pooling: float = 0.05, ridge: float = 0.02
) -> QualityModel:
    """Fit the model to the documents whose ``labels.quality`` is 0 or 1.

    Each class's covariance is shrunk by ``pooling`` towards the pooled covariance, and further if
    the class has few examples. Then ``ridge`` times each statistic's overall variance is added to
    the diagonal. Null ids, null labels and ids with conflicting labels are ignored. If either class
    has no examples, every document gets the same score: the smoothed proportion of good examples.
    """
    consistent_labels = (
        labels.filter(F.col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    moment_sums = (
        statistics.select("doc_id", "statistics")
        .join(consistent_labels, "doc_id")
        .mapInArrow(_compute_moments, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    n_features = len(STATISTIC_NAMES)
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for flat_index, value in moment_sums.collect():
        moments.flat[flat_index] = value

    class_counts = moments[:, 0, 0]
    log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
    if not class_counts.all():
        return QualityModel(
            *(Gaussian(p, np.zeros(n_features), np.eye(n_features)) for p in log_priors)
        )
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_covariance = np.average(covariances, axis=0, weights=class_counts)
    ridge_term = np.diag(
        ridge * np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-6
    )
    shrinkage_weights = pooling + (1 - pooling) * n_features / (
        class_counts + n_features
    )
    cholesky_factors = [
        np.linalg.cholesky(
            (1 - weight) * covariance + weight * pooled_covariance + ridge_term
        )
        for weight, covariance in zip(shrinkage_weights, covariances)
    ]
    return QualityModel(*map(Gaussian, log_priors, means, cholesky_factors))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` per row. The score is the probability that the document is good."""
    features_df = statistics.select("doc_id", "statistics")
    return features_df.mapInArrow(
        partial(_score_batches, model), "doc_id long, score double"
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches):
        features = _compute_text_statistics(docs["text"])
        statistics = list_array(
            features.ravel(), np.full(len(docs), len(STATISTIC_NAMES))
        )
        yield pa.record_batch({"doc_id": docs["doc_id"], "statistics": statistics})


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    data, _ = get_bytes_and_offsets(texts)
    words = TokenizedTexts(texts, LOWER_CASE)
    n_words = words.counts
    n_bytes = np.diff(words.text_starts)

    def build_byte_mask(characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.translate(lookup_table), bool)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_starts))

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(mask)[words.first])

    def count_duplicate_ngrams(length: int) -> np.ndarray:
        rows, starts = words.windows(length)
        keys = np.sort(
            rows.astype(np.uint64) << 44 | words.hash_runs(starts, length) >> 20
        )
        return np.bincount(rows[1:][keys[1:] == keys[:-1]], minlength=len(texts))

    ends_sentence = build_byte_mask(".?!")[words.ends - 1]
    line_breaks = np.append(np.flatnonzero(build_byte_mask("\n")), words.text_starts)
    ends_line = np.bincount(np.searchsorted(words.starts, line_breaks))[1:] > 0
    n_lines = count_words(ends_line)
    doc_word_keys = words.hashes ^ mix_hash(words.rows)
    sizes = [n_words + 1, (n_bytes + 1) / (n_words + 1), (n_words + 1) / (n_lines + 1)]
    ratios = [
        *(
            (count_bytes(build_byte_mask(characters)), n_bytes)
            for characters in _BYTE_CLASSES
        ),
        (count_words(words.ends - words.starts <= _SHORT_WORD_BYTES), n_words),
        (count_words(ends_sentence), n_words),
        (count_words(build_byte_mask(",;:")[words.ends - 1]), n_words),
        (count_words(ends_line & ~ends_sentence), n_lines),
        (count_words(np.diff(doc_word_keys, prepend=~doc_word_keys[:1]) == 0), n_words),
        (count_duplicate_ngrams(1), n_words),
        (count_duplicate_ngrams(_PHRASE_WORDS), n_words),
    ]
    arcsine_ratios = [
        np.arcsin(np.sqrt(count / np.maximum(total, 1))) for count, total in ratios
    ]
    return np.column_stack([*map(np.log, sizes), *arcsine_ratios])


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer product of ``(1, statistics)`` with itself over the rows of each class."""
    sums = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
    for batch in batches:
        features = np.insert(_to_feature_matrix(batch), 0, 1.0, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            sums[label] += class_features.T @ class_features
    yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _score_batches(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": model.probability(_to_feature_matrix(batch)),
            }
        )
