"""Tests for word hashing, salted joins and connected components."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import compute_expected_components
from turnout.llm.buckets import map_buckets
from turnout.llm.components import EDGE_SCHEMA, connected_components
from turnout.llm.tables import sample_by_hash, salted_join, scratch_tables
from turnout.llm.words import TokenizedTexts
from turnout.session import default_settings, create_literal_df


@settings(deadline=None)
@given(st.lists(st.text("aé\0 \t\x1f", max_size=40), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    words = [word for doc_words in expected for word in doc_words]
    assert tokenized.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert tokenized.values().to_pylist() == words
    assert (
        len(set(words))
        == len(set(tokenized.hashes))
        == len(set(zip(words, tokenized.hashes)))
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    df = spark.range(9000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    counts_df = df.groupBy("key").agg(F.count("*").alias("n_rows"))
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, shuffle_join_conf):
        joined_df = salted_join(df, counts_df, ["key"], "id")
        rows = joined_df.select(
            "id", "key", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.id for row in rows) == list(range(9000))
    assert len({row.task for row in rows if row.key == 0}) > 4


def test_map_buckets_passes_one_full_bucket_per_call_when_buckets_share_a_task(spark):
    n_buckets = 40 * spark.sparkContext.defaultParallelism
    df = spark.range(3 * n_buckets).select(
        (F.col("id") % n_buckets).cast("int").alias("bucket")
    )
    sizes = map_buckets(
        df, n_buckets, lambda batch: pa.record_batch({"n": [len(batch)]}), "n long"
    )
    assert sizes.collect() == [(3,)] * n_buckets


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(999, i) for i in range(500, 700)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    with scratch_tables(spark, "test") as checkpoint:
        actual = connected_components(
            create_literal_df(spark, edges, EDGE_SCHEMA), checkpoint, links_per_task
        )
        non_loops = [(a, b) for a, b in edges if a != b]
        assert dict(actual.collect()) == compute_expected_components(
            sum(non_loops, ()), non_loops
        )


def test_scratch_tables_are_removed_after_use(spark):
    with scratch_tables(spark, "test") as checkpoint:
        file = Path(urlparse(checkpoint(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parents[1].exists()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    expected, actual = (
        sample_by_hash(spark.range(0, 5000, 1, n), "id", 50).collect() for n in (1, 7)
    )
    assert expected == actual
    assert len(expected) == 50
