import random

import pytest

from tests.checks import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)
from turnout.llm.substring_dedup import remove_duplicate_spans


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    expected = []
    for doc_id, words in tokenized_docs:
        removed_positions = {
            position
            for start in range(len(words) - width + 1 if doc_id is not None else 0)
            if first_doc_by_ngram[tuple(words[start : start + width])] < doc_id
            for position in range(start, start + width)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append((doc_id, len(removed_positions), remaining_words))
    return expected


def assert_equals_brute_force(
    spark, rows: list[tuple], width: int, **sizes: int
) -> None:
    deduped_rows = remove_duplicate_spans(
        documents(spark, rows), width, **sizes
    ).collect()
    actual = [
        (row.doc_id, row.n_removed, (row.text or "").encode().split())
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, width))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 12_000, "automaton_words": 120}])
def test_matches_brute_force_on_mixed_corpus(spark, sizes):
    passage = random_text(120, "passage")
    long_text = random_text(5000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        "ab " * 49,
        f"{random_text(60, 'own')} " * 3,
    ]
    texts += [
        f"{random_text(9, (n, k))} {random_text(n, n)} {random_text(9, k)}"
        for n in (49, 50, 51)
        for k in "ab"
    ]
    texts += [
        f"{random_text(n, n)} {passage} {random_text(n % 7, -n)}" for n in range(40)
    ]
    texts += [replace_random_words(random_text(300, "near"), 3, n) for n in range(30)]
    texts += [
        passage.upper(),
        passage.replace(" ", "\r\n"),
        " ".join(passage.split()[30:90]),
    ]
    random.Random(0).shuffle(texts)
    duplicate_id_rows = [(900, random_text(70, "twice"))] * 2 + [
        (901, random_text(70, seed)) for seed in ("twice", "x")
    ]
    assert_equals_brute_force(
        spark, [*enumerate(texts), *duplicate_id_rows, (None, passage)], 50, **sizes
    )


@pytest.mark.parametrize("width", [1, 2, 9])
def test_matches_brute_force_on_heavily_overlapping_spans(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    assert_equals_brute_force(spark, list(enumerate(texts)), width)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " é\n\na  b\tc\nend\n"), (3, None)])
    rows_by_id = {
        row.doc_id: row for row in remove_duplicate_spans(docs_df, 3).collect()
    }
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, 3)] == [
        "a b c",
        " é\n\nend\n",
        None,
    ]
    assert rows_by_id[2].removed_spans == [(1, 3, 5, 12)]
    assert (rows_by_id[2].n_removed, rows_by_id[2].spans, rows_by_id[2]["a.b"]) == (
        3,
        "clash",
        "clash",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
