"""Test exactly-once publishing, archiving and validation across stops, crashes and replays."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.checks import (
    assert_same_rows,
    failing_once,
    delete_last_commit,
    losing_executors,
)
from tests.made_up import (
    LARGEST,
    START_MS,
    timestamp_at,
    write_stream_file,
    make_log_rows,
    make_reply,
)
from turnout.sources.logs import FileLog
from turnout.sources.stores import FileStore
from turnout.streaming.archive import ArchiveJob, DedupJob, ResumedArchiveJob
from turnout.streaming.bad_records import ValidateJob
from turnout.streaming.progress import OffsetLog, OffsetLogJob, logged_progress
from turnout.streaming.publish import PublishJob

EARLY_RECORDS = make_log_rows([make_reply(rsvp_id=1), "ping", make_reply(rsvp_id=2)])
LATE_RECORDS = make_log_rows([b"\xff", make_reply(rsvp_id=3)], [6, 7], first_offset=3)


@pytest.fixture
def settings(folder) -> dict:
    paths = {name: folder(name) for name in ("log", "quarantine", "progress")}
    return paths | {"start_at": "earliest", "drain": True}


@pytest.fixture
def archiver(spark, folder, settings) -> ArchiveJob:
    return ArchiveJob(spark, archive=folder("archive"), **settings)


def get_archived_ids(job: ArchiveJob | DedupJob) -> list[int]:
    archived_df = FileStore(job.spark, job.archive).archived.read()
    return sorted(row.rsvp_id for row in archived_df.collect())


def assert_processed_exactly_once(job: ArchiveJob) -> None:
    assert get_archived_ids(job) == [1, 2, 3]
    quarantined_df = job.quarantined.read().select("log_offset", "reason", "msg_value")
    assert_same_rows(
        quarantined_df, [(1, "not_json", b"ping"), (3, "not_utf8", b"\xff")]
    )
    assert_same_rows(
        OffsetLog(job).read(), [(START_MS, 0, 0, 3, 3), (START_MS + 5000, 0, 3, 5, 2)]
    )


def test_publish_job_resumes_and_feeds_archive(spark, folder, archiver):
    job = PublishJob(
        spark,
        feed=folder("feed"),
        log=archiver.log,
        progress=folder("publisher"),
        drain=True,
    )
    write_stream_file(
        job.feed,
        [(1, 1, timestamp_at(0), make_reply(rsvp_id=1)), (2, 1, timestamp_at(1), "")],
        "feed_frames",
    )
    job.run()
    write_stream_file(
        job.feed, [(3, 2, timestamp_at(2), make_reply(rsvp_id=1))], "feed_frames"
    )
    with failing_once("/log/"), pytest.raises(StreamingQueryException):
        job.run()
    archiver.run()
    assert get_archived_ids(archiver) == [1]

    job.run()
    delete_last_commit(job.progress)
    job.run()
    archiver.run()
    assert_same_rows(
        FileLog(spark, job.log).read().select("log_offset"), [(1,), (2,), (3,)]
    )
    assert get_archived_ids(archiver) == [1, 1]


@pytest.mark.parametrize("place", ["/quarantine/", "/archive/", "/offset_ranges/"])
def test_archive_job_recovers_from_write_failure_in_any_sink(archiver, place, caplog):
    write_stream_file(archiver.log, EARLY_RECORDS)
    with failing_once(place), pytest.raises(StreamingQueryException):
        archiver.run()
    assert "ArchiveJob failed" in caplog.text
    assert OffsetLog(archiver).read().isEmpty()

    write_stream_file(archiver.log, LATE_RECORDS)
    archiver.run()
    assert_processed_exactly_once(archiver)


def test_archive_job_runs_until_stopped(archiver, caplog):
    caplog.set_level(logging.INFO, "turnout")
    write_stream_file(archiver.log, EARLY_RECORDS)
    query = replace(archiver, drain=False, poll_seconds=0.1).start()
    try:
        query.processAllAvailable()
        write_stream_file(archiver.log, LATE_RECORDS)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_processed_exactly_once(archiver)
    assert "up to 0:3" in caplog.text
    assert "up to 0:5" in caplog.text


def test_logs_offsets_for_every_partition(archiver, caplog):
    caplog.set_level(logging.INFO, "turnout")
    write_stream_file(
        archiver.log,
        [
            make_log_rows([make_reply()], partition=partition)[0]
            for partition in range(50)
        ],
    )
    archiver.run()
    assert {f"{partition}:1" for partition in range(50)} <= set(caplog.text.split())


def test_time_bounded_job_processes_late_arriving_files(archiver):
    write_stream_file(archiver.log, EARLY_RECORDS[1:] + LATE_RECORDS)
    bounded_job = replace(archiver, until_micros=(START_MS + 7000) * 1000)
    with failing_once("/archive/"), pytest.raises(StreamingQueryException):
        bounded_job.run()
    with pytest.raises(ValueError, match="finish reading"):
        archiver.run()
    bounded_job.run()
    assert get_archived_ids(archiver) == [2]
    with pytest.raises(ValueError, match="already read up to"):
        replace(archiver, until_micros=0).run()

    write_stream_file(archiver.log, EARLY_RECORDS[:1])
    bounded_job.run()
    archiver.run()
    assert_processed_exactly_once(archiver)
    with pytest.raises(ValueError, match="without a bound"):
        bounded_job.run()


def test_listener_logs_batch_progress_and_termination(spark, archiver, caplog):
    caplog.set_level(logging.INFO, "turnout")
    write_stream_file(archiver.log, EARLY_RECORDS)
    with logged_progress(spark):
        archiver.run()
    assert "finished batch 0: 3 records" in caplog.text
    assert "ended normally" in caplog.text


def test_start_at_newest_applies_only_to_first_run(archiver):
    job = replace(archiver, start_at="newest")
    write_stream_file(job.log, EARLY_RECORDS)
    job.run()
    write_stream_file(job.log, LATE_RECORDS)
    job.run()
    assert get_archived_ids(job) == [3]


def test_archive_job_handles_max_int64_offset(archiver):
    write_stream_file(archiver.log, make_log_rows([make_reply()], first_offset=LARGEST))
    archiver.run()
    assert OffsetLog(archiver).read().collect() == [(START_MS, 0, LARGEST, LARGEST, 1)]


def test_rejects_checkpoint_path_inside_output_directory(archiver):
    with pytest.raises(ValueError, match="apart from the archive"):
        replace(archiver, progress=f"{archiver.archive}/progress").start()


def test_resumes_from_committed_offsets_only_on_first_run(spark, folder, settings):
    del settings["start_at"]
    job = ResumedArchiveJob(
        spark, commits=folder("commits"), archive=folder("archive"), **settings
    )
    write_stream_file(
        job.commits, [(1, "archiver", 0, 2, timestamp_at(1), None)], "offset_commits"
    )
    write_stream_file(job.log, EARLY_RECORDS)
    job.run()
    job.run()
    assert get_archived_ids(job) == [2]

    write_stream_file(
        job.commits, [(2, "archiver", 0, 99, timestamp_at(9), None)], "offset_commits"
    )
    write_stream_file(job.log, LATE_RECORDS)
    job.run()
    assert get_archived_ids(job) == [2, 3]


def test_dedup_state_survives_crash_and_restart(spark, folder, settings):
    job = DedupJob(spark, archive=folder("archive"), **settings)
    original_reply = make_reply(rsvp_id=1)
    updated_reply = make_reply(rsvp_id=1, response="no")
    old_reply = make_reply(rsvp_id=2, m_time=0, response=None)
    write_stream_file(
        job.log,
        make_log_rows([original_reply, original_reply, old_reply, "ping", "ping"]),
    )
    job.run()
    later_replies = [
        old_reply,
        original_reply,
        updated_reply,
        make_reply(without=["m_time"]),
    ]
    write_stream_file(
        job.log, make_log_rows(later_replies, [10**6] * len(later_replies), partition=1)
    )
    with failing_once("/archive/"), pytest.raises(StreamingQueryException):
        job.run()
    job.run()
    delete_last_commit(job.progress)
    job.run()
    write_stream_file(
        job.log, make_log_rows([updated_reply, make_reply(rsvp_id=3)], partition=2)
    )
    job.run()

    assert get_archived_ids(job) == [1, 1, 2, 3]
    reasons_df = job.quarantined.read().select("reason")
    assert_same_rows(reasons_df, [("not_json",), ("not_json",), ("no_version",)])


def test_recomputed_batch_is_not_deduplicated_against_its_own_output(
    spark, folder, settings
):
    job = DedupJob(spark, archive=folder("archive"), batch_limit=1, **settings)
    write_stream_file(
        job.log, make_log_rows([make_reply(rsvp_id=1)] * 500 + [make_reply(rsvp_id=2)])
    )
    write_stream_file(
        job.log,
        make_log_rows([make_reply(rsvp_id=1), make_reply(rsvp_id=3)], partition=1),
    )
    with losing_executors(spark):
        job.run()
    assert get_archived_ids(job) == [1, 2, 3]


def test_replayed_batch_is_not_duplicated_in_offset_log(spark, settings):
    del settings["quarantine"]
    job = OffsetLogJob(spark, **settings)
    write_stream_file(job.log, EARLY_RECORDS[:2])
    job.run()
    delete_last_commit(job.progress)
    write_stream_file(job.log, EARLY_RECORDS[2:])
    job.run()
    assert_same_rows(OffsetLog(job).read(), [(START_MS, 0, 0, 3, 3)])


@pytest.mark.parametrize("policy", ["quarantine", "drop"])
def test_validation_forwards_valid_records(spark, folder, settings, policy):
    job = ValidateJob(
        spark, valid_log=folder("valid"), on_bad_record=policy, **settings
    )
    write_stream_file(job.log, make_log_rows([make_reply(), "{}", None]))
    with failing_once("/valid/"), pytest.raises(StreamingQueryException):
        job.run()
    job.run()
    valid_df = FileLog(spark, job.valid_log).read().select("log_offset", "msg_value")
    assert_same_rows(valid_df, [(0, make_reply().encode())])
    assert job.quarantined.read().count() == (2 if policy == "quarantine" else 0)


def test_validation_fail_policy_raises_on_bad_record(spark, folder, settings):
    job = ValidateJob(
        spark, valid_log=folder("valid"), on_bad_record="fail", **settings
    )
    write_stream_file(job.log, make_log_rows([make_reply(), "{}"], partition=4))
    with pytest.raises(
        StreamingQueryException, match="no_group at offset 1 of partition 4"
    ):
        job.run()
    assert not Path(job.valid_log).exists()


def test_settings_are_validated_on_construction(archiver):
    with pytest.raises(ValueError, match="name a quarantine"):
        replace(archiver, quarantine=None)
    with pytest.raises(ValueError, match="start_at must be one of"):
        replace(archiver, start_at="oldest")
