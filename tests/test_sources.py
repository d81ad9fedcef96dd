"""Tests for output tables, model persistence, the shared directory and connector options."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.checks import assert_same_rows, failing_once, get_query_plan
from tests.made_up import timestamp_at, write_stream_file, make_log_rows, make_reply
from turnout import schemas
from turnout.model import ResponseModel
from turnout.operators.examples import extract_message_examples
from turnout.operators.messages import records_to_documents
from turnout.session import (
    default_settings,
    create_literal_df,
    materialize,
    get_shared_dir,
)
from turnout.sources import files, outputs
from turnout.sources.logs import FileLog, open_log
from turnout.sources.models import load_model, save_model
from turnout.sources.outputs import AppendTable, MergeTable, ReplaceTable
from turnout.sources.stores import open_store
from turnout.streaming.archive import ResumedArchiveJob

COUNTS_SCHEMA = "key string, n bigint"


def counts(spark, **counts_by_key: int) -> DataFrame:
    return create_literal_df(spark, list(counts_by_key.items()), COUNTS_SCHEMA)


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_append_is_idempotent_and_atomic(spark, folder):
    table = AppendTable(spark, folder("table"), COUNTS_SCHEMA)
    assert table.read().collect() == []
    table.append(counts(spark, a=1), "first")
    table.append(counts(spark, a=99), "first")
    with failing_once("/table/"), pytest.raises(OSError):
        table.append(counts(spark, b=2), "second")
    assert table.read().collect() == [("a", 1)]
    assert spark.read.parquet(folder("table")).collect() == [("a", 1, "first")]


def test_replace_preserves_column_types_even_when_empty(spark, folder):
    table = ReplaceTable(spark, folder("table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(counts(spark, **{"007": 1}), ["key"]).first().key == "007"
    assert dict(table.replace(counts(spark), ["key"]).dtypes) == {
        "key": "string",
        "n": "bigint",
    }


def test_merge_compacts_commits_and_is_idempotent(spark, folder):
    table = MergeTable(
        spark, folder("table"), COUNTS_SCHEMA, add_up, min_commits_per_version=3
    )
    for batch_id in range(4):
        for _ in range(2):
            table.merge(
                counts(spark, always=1, **{f"only_{batch_id}": 5}), f"batch-{batch_id}"
            )
    assert_same_rows(
        table.read(), [("always", 4), *((f"only_{i}", 5) for i in range(4))]
    )
    assert len(list(Path(folder("table")).glob("v*"))) == 2


def test_merge_compacts_large_table_at_max_commits(spark, folder):
    limits = {"min_commits_per_version": 1, "max_commits_per_version": 4}
    table = MergeTable(spark, folder("table"), COUNTS_SCHEMA, add_up, **limits)
    table.merge(spark.range(5000).selectExpr("string(id) AS key", "id AS n"), "large")
    version_counts = []
    for batch_id in range(3):
        table.merge(counts(spark, small=1), f"batch-{batch_id}")
        version_counts.append(len(list(Path(folder("table")).glob("v*"))))
    assert version_counts == [1, 1, 2]
    assert table.read().filter("key = 'small'").collect() == [("small", 3)]


def test_keyed_table_read_shuffles_only_changed_keys(spark, folder, monkeypatch):
    input_row_counts = []

    def combine_spy(rows: DataFrame) -> DataFrame:
        input_row_counts.append(rows.count())
        return add_up(rows)

    table = MergeTable(spark, folder("table"), COUNTS_SCHEMA, combine_spy, "key")
    table.merge(spark.range(5000).selectExpr("string(id) AS key", "1L AS n"), "large")
    table.merge(counts(spark, new=5, **{"7": 2}), "small")
    merged_df = table.read()
    assert input_row_counts[-1] == 3
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(merged_df)
    assert_same_rows(merged_df.groupBy("n").count(), [(1, 4999), (3, 1), (5, 1)])

    monkeypatch.setattr(outputs, "MAX_BROADCAST_ROWS", 1)
    assert_same_rows(table.read(), merged_df.collect())
    table.settle()
    assert_same_rows(table.read(), merged_df.collect())
    assert input_row_counts[-1] == 0


@pytest.mark.parametrize(
    ("other", "overlaps"),
    [
        ("/data/out/", True),
        ("file:/data/out/progress", True),
        ("/data/out-progress", False),
        ("kafka://a.example:9092,b.example:9092/data", False),
        ("mongodb+srv://db.example/data.out?w=majority", False),
    ],
)
def test_detects_overlapping_locations(spark, other, overlaps):
    assert (
        files.Location(spark, other).overlaps(files.Location(spark, "/data/out"))
        == overlaps
    )


def test_versions_sort_numerically_and_ignore_unrelated_directories(spark, folder):
    versions = files.VersionedDirectory(spark, folder("versions"))
    assert versions.current() is None
    for version in (10, 1_000_000, 9, 999_999):
        versions[version].make_folder()
    (versions.folder / "various").make_folder()
    assert versions.newest_numbers(3) == [1_000_000, 999_999, 10]


def test_concurrent_writers_cannot_publish_same_version(spark, folder):
    versions = files.VersionedDirectory(spark, folder("versions"))
    with pytest.raises(FileExistsError), versions.publishing() as slow_writer:
        slow_writer.write_json({"by": "slower"})
        with versions.publishing() as fast_writer:
            fast_writer.write_json({"by": "faster"})
    assert versions.current().read_json() == {"by": "faster"}


def test_repartitions_for_parsing_only_with_few_small_files(spark, folder, monkeypatch):
    log = FileLog(
        spark, write_stream_file(folder("log"), make_log_rows(["ping"] * 100))
    )
    records_df = log.read()
    assert log.for_parsing(records_df) is records_df

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    monkeypatch.setattr(files, "_MIN_PARSING_BYTES", 1)
    assert log.for_parsing(records_df).rdd.getNumPartitions() == 6
    for partition in (1, 2):
        write_stream_file(log.path, make_log_rows(["ping"], partition=partition))
    assert log.for_parsing(records_df) is records_df


def test_partially_saved_model_is_not_loaded(spark, folder):
    saved_model = ResponseModel(0.1 + 0.2, -1e-300, 1 / 3, threshold=0.7, model_id=-4)
    save_model(spark, saved_model, folder("model"))
    with failing_once("/model/"), pytest.raises(OSError):
        save_model(spark, ResponseModel(9.0, 9.0, 9.0), folder("model"), overwrite=True)
    assert load_model(spark, folder("model")) == saved_model


def test_loading_spark_ml_model_matches_features_by_name(spark, folder):
    rows = [(1.0, 0.0, 1.0), (1.0, 0.0, 0.0), (-1.0, 0.0, 0.0)]
    examples_df = create_literal_df(
        spark, rows, "group_lat double, group_lon double, label double"
    )
    assembler = VectorAssembler(
        inputCols=["group_lon", "group_lat"], outputCol="features"
    )
    pipeline_model = Pipeline(stages=[assembler, LogisticRegression(maxIter=2)]).fit(
        examples_df
    )
    pipeline_model.save(folder("swapped"))
    model = load_model(spark, folder("swapped"))
    assert (model.coef_lat > 0, model.coef_lon, model.threshold) == (True, 0, 0.5)

    assembler.setInputCols(["guests", "group_lat"])
    pipeline_model.save(folder("other"))
    with pytest.raises(ValueError, match="expected a model of"):
        load_model(spark, folder("other"))


def test_cluster_requires_configured_shared_dir():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get = {"spark.checkpoint.dir": "hdfs:///shared"}.get
    assert get_shared_dir(session) == "hdfs:///shared"
    session.conf.get = {}.get
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_materialized_df_is_independent_of_source_and_cache(spark, folder):
    log = FileLog(
        spark, write_stream_file(folder("log"), make_log_rows(["ping", "pong"]))
    )
    materialized_df = materialize(log.read().select("log_offset"))
    for file in Path(log.path).iterdir():
        file.write_bytes(b"")
    spark.catalog.clearCache()
    assert materialized_df.collect() == [(0,), (1,)]


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    assert [spark.conf.get(key) for key in defaults] == ["8", "0"]


# Connectors are not installed in the test environment, so these tests mock Spark's readers and writers.


def test_reads_kafka_topic_as_log_records(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = create_literal_df(
        spark, [(b"7", b"ping", 2, 40, timestamp_at(0))], kafka_schema
    )
    log = open_log(spark, "kafka://a.example:9092,b.example:9092/replies")
    with mock.patch.object(
        DataStreamReader, "load", return_value=kafka_df
    ) as mock_load:
        records_df = log.stream("newest", "unused", batch_limit=500)
    assert (
        records_df.dtypes
        == create_literal_df(spark, [], schemas.LOG_RECORDS_SCHEMA).dtypes
    )
    assert records_df.drop("logged_at").collect() == [(2, 40, "7", b"ping")]
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "replies",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 500,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }


def test_writes_only_value_column_to_kafka(spark, folder):
    records_df = FileLog(
        spark, write_stream_file(folder("log"), make_log_rows(["ping"]))
    ).read()
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        open_log(spark, "kafka://a.example:9092/replies").append(records_df, "first")
    [writer], options = mock_save.call_args
    assert [row.asDict() for row in writer._df.collect()] == [{"value": b"ping"}]
    assert (options["topic"], options["kafka.max.block.ms"]) == ("replies", 10_000)
    with pytest.raises(ValueError, match="expected kafka://"):
        open_log(spark, "kafka://a.example:9092")


def test_resumed_archive_sets_starting_offset_per_kafka_partition(spark, folder):
    commits = [
        (1, "archiver", 0, 70, timestamp_at(1), None),
        (2, "archiver", 2, 9, timestamp_at(1), None),
    ]
    job = ResumedArchiveJob(
        spark,
        log="kafka://a.example:9092/replies",
        commits=write_stream_file(folder("commits"), commits, "offset_commits"),
        n_partitions=4,
        **{name: folder(name) for name in ("archive", "quarantine", "progress")},
    )
    with mock.patch.object(DataStreamReader, "load") as mock_load:
        job.stream_log()
    starting_offsets = json.loads(mock_load.call_args.kwargs["startingOffsets"])
    assert starting_offsets == {"replies": {"0": 70, "1": -1, "2": 9, "3": -1}}


def test_reads_mongodb_collection_with_mixed_field_types(spark):
    rows = [
        ("a", None, None, make_reply(lat=1.5)),
        ("b", None, "own field", make_reply(lat="north")),
    ]
    rows.append(("0:7", "7", make_reply(lat=2.5), "{}"))
    # These are dummy credentials.
    store = open_store(spark, "mongodb://reader:secret@db.example/events.replies")
    with mock.patch.object(DataFrameReader, "load") as mock_load:
        mock_load.side_effect = lambda schema, **options: create_literal_df(
            spark, rows, schema
        )
        documents_df = store.read()
    options = mock_load.call_args.kwargs
    assert (options["format"], options["connection.uri"]) == ("mongodb", store.uri)
    assert (
        json.loads(options["aggregation.pipeline"])[0]["$project"]["whole"] == "$$ROOT"
    )
    assert documents_df.dtypes == [("doc_id", "bigint"), ("body", "string")]
    examples_df = extract_message_examples(documents_df, F.col("body")).selectExpr(
        "group_lat", "doc_id = 7"
    )
    assert_same_rows(examples_df, [(1.5, False), (2.5, True)])
    assert "secret" not in repr(store)


def test_writes_mongodb_documents_with_parsed_fields_and_unique_ids(spark, folder):
    positions = [(0, 2**47), (1, 0), (2**17, 0), (0, 0), (0, -1), (1, 11), (11, 1)]
    records = [
        (*position, timestamp_at(0), None, make_reply(lat=1.5, fee=3).encode())
        for position in positions
    ]
    log_df = (
        FileLog(spark, write_stream_file(folder("log"), records))
        .read()
        .withColumn("rsvp_id", F.lit(1))
    )
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        open_store(spark, "mongodb://db.example/events.replies").append(
            records_to_documents(log_df), "first"
        )
    [writer], options = mock_save.call_args
    saved_rows = writer._df.collect()
    assert (
        len({row["_id"] for row in saved_rows})
        == len({row.doc_id for row in saved_rows})
        == 7
    )
    assert {(row.group.group_lat, row.response, row.body) for row in saved_rows} == {
        (1.5, "yes", make_reply(lat=1.5, fee=3))
    }
    assert options["operationType"] == "replace"
