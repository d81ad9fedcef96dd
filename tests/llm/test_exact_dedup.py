import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.checks import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from turnout.llm import exact_dedup
from turnout.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from turnout.llm.trie import PatriciaTrie

TEXTS = [*EDGE_CASE_TEXTS * 2, "One", "one ", "on", *["hot"] * 300]
TEXTS += [random_text(9, i % 70) for i in range(200)]
ROWS = [
    *enumerate(TEXTS, start=-5),
    (7, "x"),
    (7, "x"),
    (None, "x"),
    (None, "y"),
    (None, "y"),
]


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=6).map(str.encode)))
def test_trie_counts_match_counter(keys):
    trie = PatriciaTrie()
    for key in keys:
        node = trie.terminal(key)
        node.value = (node.value or 0) + 1
    actual = [
        item for prefix in list(trie.subtree_bytes) for item in trie.pop_subtree(prefix)
    ]
    assert sorted(actual) == sorted(Counter(keys).items())
    assert trie.n_bytes == 0


def assert_keep_ids(actual: list, choose) -> None:
    expected = []
    for doc_id, text in ROWS:
        ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(ids), digest))
    assert_same_rows([(*row[:3], row.text_sha256) for row in actual], expected)
    kept_rows = [(row.doc_id, row.text_sha256) for row in actual if row.kept]
    assert_same_rows(
        kept_rows, {(keep_id, digest) for _, keep_id, _, digest in expected}
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("trie_bytes", [2_000, exact_dedup.TRIE_BYTES])
def test_keep_ids_with_and_without_spilling(spark, keep, choose, trie_bytes):
    assert_keep_ids(
        find_exact_duplicates(documents(spark, ROWS), keep, trie_bytes).collect(),
        choose,
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_route", lambda text: F.octet_length(text).cast("long") % 2
    )
    assert_keep_ids(find_exact_duplicates(documents(spark, ROWS)).collect(), min)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    rows = [(row.doc_id, row.text or "") for row in deduped_df.collect()]
    assert sorted(text for _, text in rows) == sorted({text or "" for _, text in ROWS})
    assert {(-5, ""), (7, "x"), (None, "y")} <= set(rows)


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
