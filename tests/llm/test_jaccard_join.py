import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    compute_expected_components,
    random_words,
)
from turnout.llm import jaccard_join
from turnout.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from turnout.llm.parity import ShingleSets, SimilarityConfig


def get_shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_components(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(sets_with_id, 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    components = compute_expected_components(dict(sets_with_id), edges)
    return [
        (doc_id, len(shingles), components.get(doc_id))
        for doc_id, shingles in shingle_sets
    ]


def make_varied_rows() -> list[tuple]:
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two WORDS", "É", "é"]
    for length in (6, 9, 20, 36, 68, 69, 130, 400):
        texts += [
            replace_random_words(
                random_text(length, length), n * length // 100, (length, n)
            )
            for n in range(7)
        ]
        texts += [
            " ".join(random_words(length, length)[: length * n // 10])
            for n in (5, 6, 8)
        ]
    # Boundary cases: sharing 75 of 100 shingles meets the Jaccard threshold, and 74 does not.
    texts += [
        random_text(n, seed)
        for seed, prefix_len in (("in", 79), ("out", 78))
        for n in (prefix_len, 104)
    ]
    texts += [
        f"{random_text(60, 'boilerplate')} {random_text(5 + n % 25, ('own', n))}"
        for n in range(60)
    ]
    random.Random(0).shuffle(texts)
    duplicate_id_rows = [(900, random_text(30, "twice"))] * 2 + [
        (901, random_text(30, seed)) for seed in ("twice", 1)
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, random_text(30, "twice")),
        *[(902, "")] * 2,
        (903, ""),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 70), *[st.integers(0, 12)] * 2, st.integers(50, 100), st.randoms()
)
def test_sketches_bound_set_difference_and_similar_sets_share_a_block(
    n_shared, n_left, n_right, threshold_pct, rng
):
    tokens = [
        str(number) for number in rng.sample(range(10**6), n_shared + n_left + n_right)
    ]
    similarity = SimilarityConfig(1, threshold_pct)
    sets = ShingleSets(
        pa.array([" ".join(tokens[: n_left + n_shared]), " ".join(tokens[n_left:])]),
        similarity,
    )
    left, right = sets.folded_sketches(1)
    assert np.bitwise_count(left ^ right).sum() <= n_left + n_right

    signatures = sets.signatures()
    blocking_keys = [set(), set()]
    by_sketch = np.split(signatures.values, np.cumsum(signatures.counts))
    for row, n_needed, values in zip(signatures.rows, signatures.n_needed, by_sketch):
        blocking_keys[row] |= set(sorted(values)[:n_needed])
    if n_shared and 100 * n_shared >= threshold_pct * (n_shared + n_left + n_right):
        assert blocking_keys[0] & blocking_keys[1]


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (SimilarityConfig(), 250_000),
        (SimilarityConfig(), 700),
        (SimilarityConfig(2, 60), 250_000),
    ],
)
def test_components_match_brute_force(spark, similarity, block_shingles):
    rows = make_varied_rows()
    actual = find_near_duplicates(documents(spark, rows), similarity, block_shingles)
    assert_same_rows(
        actual,
        brute_force_components(rows, similarity.shingle_words, similarity.percent),
    )


def test_large_near_duplicate_group_is_connected_at_linear_cost(spark, monkeypatch):
    original_tiles = jaccard_join._tiles
    row_counts = []

    def tiles_spy(*args, **kwargs):
        tiles_df = original_tiles(*args, **kwargs)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    rows = [
        (doc_id, replace_random_words(random_text(120, "hot"), 1, doc_id))
        for doc_id in range(1500)
    ]
    actual = find_near_duplicates(documents(spark, rows), block_shingles=8_000)
    assert actual.groupBy("component_id").count().collect() == [(0, 1500)]
    # An all-pairs comparison of the group's 40 blocks would replicate every text 40 times.
    assert sum(row_counts) < 4 * len(rows)


def test_drop_near_duplicates_keeps_smallest_id_per_group(spark):
    text = random_text(200, "text")
    docs = documents(
        spark,
        [
            (3, text),
            (2, replace_random_words(text, 1, 0)),
            (None, text),
            (4, None),
            (5, ""),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(docs), docs.filter("NOT doc_id <=> 3").collect()
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
