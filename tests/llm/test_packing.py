import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.checks import assert_same_rows
from turnout.llm.packing import pack_best_fit, pack_sequences
from turnout.session import create_literal_df

LENGTHS_SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"
BITMAPS = st.sampled_from([0, 1, 2, 4, 2**70])


def assert_valid_bins(chunks: list, capacity: int) -> int:
    """Assert no bin overflows, has gaps or repeats a source or cluster; return the bin count."""
    packed = sorted(
        (row for row in chunks if row.n_tokens), key=lambda x: (x.bin_id, x.bin_offset)
    )
    bins = [list(rows) for _, rows in itertools.groupby(packed, lambda row: row.bin_id)]
    for rows in bins:
        *starts, end = itertools.accumulate((row.n_tokens for row in rows), initial=0)
        assert [row.bin_offset for row in rows] == starts and end <= capacity
        for column in ("source", "cluster_id"):
            values = [row[column] for row in rows if row[column] is not None]
            assert len(values) == len(set(values))
    return len(bins)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), BITMAPS, BITMAPS), min_size=1))
def test_assigns_each_chunk_to_best_fit_bin_without_conflicts(chunks):
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if (used := sum(chunk[0] for chunk in bin_chunks)) + size <= 10
            and not any(source & chunk[1] or cluster & chunk[2] for chunk in bin_chunks)
        ]
        neg_offset, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_offset))
    assert pack_best_fit(*map(list, zip(*chunks)), capacity=10) == expected


def test_skewed_source_and_cluster_pack_efficiently_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.randrange(1, 130),
            f"s{n % 17 * (n % 3 > 0)}",
            n * (rng.random() > 1 / 3),
        )
        for n in range(3000)
    ]
    df = create_literal_df(spark, rows, LENGTHS_SCHEMA)
    chunks, repartitioned = (
        pack_sequences(df.repartition(n), 100, 500).collect() for n in (1, 5)
    )
    assert_same_rows(chunks, repartitioned)
    expected = [
        (n, i, min(100, size - i))
        for n, size, _, _ in rows
        for i in range(0, size, 100)
    ]
    assert_same_rows(
        [(row.doc_id, row.token_start, row.n_tokens) for row in chunks], expected
    )
    assert assert_valid_bins(chunks, 100) * 100 < 1.05 * sum(row[1] for row in rows)


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a", 1),
        (2, 0, "a", 1),
        (3, -4, None, None),
        *[(4, 3, "a", None)] * 2,
    ]
    rows += [(None, 1, None, None)] * 200
    df = create_literal_df(spark, rows, LENGTHS_SCHEMA).withColumns(
        {"count": F.lit(9), "group": F.lit("")}
    )
    chunks = pack_sequences(df, 10).collect()
    assert len(chunks) == len(rows)
    assert {row.doc_id for row in chunks if row.bin_id is None} == {1, 2, 3}
    assert assert_valid_bins(chunks, 10) == 21
    assert pack_sequences(df.limit(0)).collect() == []
