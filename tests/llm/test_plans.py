"""Tests of the deduplication plans against reference SQL, and end-to-end pipeline tests."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.checks import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)
from tests.llm.test_packing import assert_valid_bins
from turnout.llm import plans, plans_sql, tables
from turnout.session import create_literal_df


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.exact_copy_owners, plans_sql.EXACT_DUPLICATE_GROUPS),
        (plans.near_copy_components, plans_sql.NEAR_DUPLICATE_COMPONENTS),
        (plans.repeated_passage_removal, plans_sql.WORDS_AFTER_SUBSTRING_DEDUP),
    ],
    ids=["exact", "near", "substring"],
)
def test_plan_matches_reference_sql_despite_executor_loss(
    spark, corpus_dir, monkeypatch, plan, statement
):
    original_write = tables._written
    spark_env = spark.sparkContext._jsc.sc().env()

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_write(*args)

    monkeypatch.setattr(tables, "_written", write_after_executor_loss)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        actual = plan(spark, corpus_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def make_corpus_df(spark, rows: list[tuple]):
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(extra_columns)


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory) -> str:
    """Write synthetic documents and label those containing a placeholder profanity as toxic."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [random_text(30, ("known", n)) + " grzxblat" * (n < 20) for n in range(120)]
    make_corpus_df(spark, list(enumerate(texts))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = create_literal_df(
        spark, [(n, int(n < 20)) for n in range(120)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, labelled_dir):
    text = random_text(300, "text")
    passage = random_text(60, "text")
    unique = random_text(100, "own")
    texts = [
        text,
        f"{unique} grzxblat",
        text,
        replace_random_words(text, 2, 0),
        f"{unique}\n{passage}",
        passage,
    ]
    docs = make_corpus_df(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, "no id"), (9, "one")]
    )
    expected = [tuple(row) for row in docs.collect()]
    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), affected_ids in zip(
        filter_stages, ([1], [2, 7, 9], [3], [4, 5]), strict=True
    ):
        docs = tables.materialize(stage(spark, docs, labelled_dir), "test")
        for doc_id in affected_ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        assert_same_rows(
            docs.filter(~F.col("text").eqNullSafe(f"{unique}\n")), expected
        )
    assert docs.filter("doc_id = 4").select("text", "n_chars").first() == (
        f"{unique}\n",
        len(unique) + 1,
    )

    chunks = pack(spark, docs, labelled_dir).collect()
    assert {row.doc_id for row in chunks} == {4, *(row[0] for row in expected)}
    assert_valid_bins(chunks, 2048)


def test_every_stage_handles_empty_input(spark, labelled_dir):
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage(spark, make_corpus_df(spark, []), labelled_dir).collect() == []


def test_pipeline_end_to_end(spark, labelled_dir):
    packed = corpus_pipeline.run(spark, labelled_dir)
    assert sorted(row.doc_id for row in packed.collect()) == list(range(20, 120))
