"""Plans that build, split and profile training examples."""

from pyspark.sql import DataFrame, SparkSession

from turnout.jobs.exports import ExportExamplesJob, SplitJob
from turnout.operators import profiling, versions
from turnout.operators.examples import (
    extract_archive_examples,
    flatten_archive,
    extract_message_examples,
)
from turnout.operators.messages import decode_record_value
from turnout.plans.runs import RunContext
from turnout.sources.dataset import read_table, read_records_for_parsing


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled table used for batch training."""
    run = RunContext(spark, data_dir, "examples")
    job = ExportExamplesJob(
        spark, typed_archive=run.table("rsvp_archive"), examples=run.folder("examples")
    )
    return job.run()


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random 80/20 train/test assignments, sampled independently for each example."""
    return _split(spark, data_dir, "random").select("archive_id", "label", "is_train")


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples 80/20 by RSVP ID, so no RSVP appears in both the train and test sets."""
    return _split(spark, data_dir, "keyed").select(
        "archive_id", "rsvp_id", "label", "is_train"
    )


def label_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and online label rules for each response value in the archive."""
    return profiling.compare_label_rules(read_table(spark, data_dir, "rsvp_archive"))


def changed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between the first and latest versions of RSVPs across the archive and log."""
    archive_versions = versions.extract_archive_versions(
        read_table(spark, data_dir, "rsvp_archive")
    )
    log_versions = versions.extract_log_versions(
        read_records_for_parsing(spark, data_dir)
    )
    return versions.count_changed_replies(archive_versions.unionByName(log_versions))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and out-of-range counts for both coordinates, per label."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    return profiling.summarise_features(extract_archive_examples(archive))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RSVP location distributions and positive rates between the archive and live log."""
    return profiling.compute_location_drift(
        extract_archive_examples(read_table(spark, data_dir, "rsvp_archive")),
        extract_message_examples(
            read_records_for_parsing(spark, data_dir), decode_record_value()
        ),
    )


def archive_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct RSVPs, members and locations per country."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    return profiling.estimate_distinct_by_country(flatten_archive(archive))


def _split(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    run = RunContext(spark, data_dir, "split")
    job = SplitJob(
        spark,
        typed_archive=run.table("rsvp_archive"),
        sets=run.folder("sets"),
        method=method,
    )
    return job.run()
