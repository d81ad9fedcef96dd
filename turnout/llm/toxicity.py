"""Document-level toxicity scoring with a classifier chain over word and stem features.

The chain predicts categories sequentially (see ``chains``), and the last one determines rejection.
It is trained on a bounded sample of labelled documents. Scoring takes one pass with no shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.arrays import iter_chunks, list_array, mix_hash, find_runs
from turnout.llm.chains import (
    BinaryClassifier,
    TermMatrix,
    TrainingConfig,
    fit_chain,
    predict_chain,
)
from turnout.llm.tables import (
    sample_by_hash,
    broadcast_if_small,
    select_id_and_text,
    scratch_tables,
    text_or_empty,
    with_positional_names,
)
from turnout.llm.words import WITHOUT_PUNCTUATION, TokenizedTexts

MAX_EXAMPLES = 12_000
MAX_TERMS = 2**16

# Common English keywords used to assign an abuse category to texts already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
    "threat": (
        "beat you",
        "destroy you",
        "find you",
        "hurt you",
        "kill you",
        "you will die",
    ),
}

_STEM_BYTES = (4, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain. ``vocabulary`` holds hashes of terms with any nonzero weight."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: list[BinaryClassifier]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return predict_chain(
            self.links, _build_term_matrix(*_hash_terms(texts), self.vocabulary)
        )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, size: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample texts and ``toxic`` flags for up to ``size`` IDs. Conflicting labels count as toxic."""
    flags = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    sample = broadcast_if_small(sample_by_hash(flags, "doc_id", size), size)
    return select_id_and_text(docs).join(sample, "doc_id")


def with_weak_labels(
    examples: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> DataFrame:
    """Add weak category labels to examples that only have a ``toxic`` flag.

    A toxic text is positive for a category if it contains one of that category's keywords.
    Non-toxic texts are negative for all categories.
    """

    def build_label(words: Sequence[str]) -> Column:
        pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        return ((F.col("toxic").cast("int") == 1) & F.col("text").rlike(pattern)).cast(
            "int"
        )

    return examples.withColumns(
        {category: build_label(words) for category, words in keywords.items()}
    )


def fit_toxicity(
    examples: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a classifier chain on ``text`` and one 0/1 label column per category, in the given order.

    Training uses up to ``max_examples`` distinct texts and the top ``max_terms`` terms by document
    frequency. Texts are deduplicated to prevent leakage between folds, and a label is positive if
    it is positive for any duplicate. A null label is treated as missing for that category only.
    With no examples, every predicted probability is 0.5.
    """
    labels = F.array(*(F.max(F.col(name).cast("double")) for name in categories))
    with scratch_tables(examples.sparkSession, "toxicity") as store:
        deduped = store(
            examples.groupBy(text_or_empty().alias("text")).agg(labels.alias("labels"))
        )
        keyed = deduped.withColumn("key", F.xxhash64("text"))
        sampled_keys = sample_by_hash(keyed.select("key"), "key", max_examples)
        sample = keyed.join(
            broadcast_if_small(sampled_keys, max_examples), "key", "left_semi"
        )
        top_terms = (
            sample.mapInArrow(_count_terms, "term long, n_docs long")
            .groupBy("term")
            .agg(F.sum("n_docs").alias("n_docs"))
            .filter(F.col("n_docs") > 1)
            .orderBy(F.desc("n_docs"), "term")
            .limit(max_terms)
        )
        vocabulary = top_terms.toArrow()["term"].to_numpy().view(np.uint64)
        schema = "key long, labels array<double>, columns array<int>"
        table = (
            sample.mapInArrow(partial(_list_terms, vocabulary), schema)
            .toArrow()
            .sort_by("key")
        )

    rows = np.arange(len(table), dtype=np.int32).repeat(
        pc.list_value_length(table["columns"])
    )
    terms = TermMatrix(
        rows, pc.list_flatten(table["columns"]).to_numpy(), len(table), len(vocabulary)
    )
    targets = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
    classifiers = fit_chain(terms, targets, config)
    is_used = np.any([classifier.term_weights for classifier in classifiers], axis=0)
    pruned = [
        BinaryClassifier(x.intercept, x.earlier_weights, x.term_weights[is_used])
        for x in classifiers
    ]
    return ToxicityModel(tuple(categories), vocabulary[is_used], pruned)


def fit_from_flags(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a chain from ``toxic`` flags alone: weakly labelled categories first, then ``toxic``."""
    examples = with_weak_labels(sample_labelled_documents(docs, labels))
    return fit_toxicity(examples, [*CATEGORY_KEYWORDS, "toxic"])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, one ``p_<category>`` per category, and ``rejected`` for every row.

    A document is rejected if the last category's probability is above the threshold. Null and empty
    texts have no terms and receive the model's minimum probabilities.
    """
    names = [f"p_{category}" for category in model.categories]
    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in names)])
    scores = select_id_and_text(docs).mapInArrow(
        partial(_score_batches, model, names), schema
    )
    return scores.withColumn("rejected", F.col(f"`{names[-1]}`") > threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` would reject, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield chunk.filter(
                model.probabilities(chunk["text"].fill_null(""))[:, -1] <= threshold
            )

    renamed = with_positional_names(docs, "text")
    return renamed.mapInArrow(filter_batches, renamed.schema).toDF(*docs.columns)


def _hash_terms(texts: pa.Array) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the number of texts, plus the row index and hash of every word and stem."""
    words = TokenizedTexts(texts, WITHOUT_PUNCTUATION)
    rows, hashes = [words.rows], [words.hashes]
    for n_bytes in _STEM_BYTES:
        eligible = np.flatnonzero(words.ends - words.starts >= n_bytes)
        rows.append(words.rows[eligible])
        hashes.append(
            mix_hash(
                words.hash_bytes(
                    words.starts[eligible], np.full(len(eligible), n_bytes)
                )
            )
        )
    return len(texts), np.concatenate(rows), np.concatenate(hashes)


def _build_term_matrix(
    n_rows: int, rows: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray
) -> TermMatrix:
    columns = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    pairs = np.sort(rows[columns >= 0] << 32 | columns[columns >= 0])
    pairs = pairs[find_runs(pairs)[0]]
    return TermMatrix(pairs >> 32, pairs.astype(np.int32), n_rows, len(vocabulary))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        n_rows, rows, hashes = _hash_terms(chunk["text"])
        vocabulary = pc.unique(hashes).to_numpy()
        n_docs = np.bincount(
            _build_term_matrix(n_rows, rows, hashes, vocabulary).columns
        )
        yield pa.record_batch({"term": vocabulary.view(np.int64), "n_docs": n_docs})


def _list_terms(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        terms = _build_term_matrix(*_hash_terms(chunk["text"]), vocabulary)
        columns = list_array(
            terms.columns, np.bincount(terms.rows, minlength=len(chunk))
        )
        yield chunk.select(["key", "labels"]).append_column("columns", columns)


def _score_batches(
    model: ToxicityModel, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        probabilities = model.probabilities(chunk["text"]).T.copy()
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], **dict(zip(names, probabilities))}
        )
