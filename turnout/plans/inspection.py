"""Plans that profile message fields, data types and null filter results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import messages, profiling, schema_checks
from turnout.operators.previews import first_documents
from turnout.operators.shapes import count_document_shapes
from turnout.sources.dataset import (
    read_documents_for_parsing,
    read_table,
    read_records_for_parsing,
)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log record into flat, typed columns, retaining malformed records."""
    return messages.flatten_records(read_records_for_parsing(spark, data_dir))


def null_filter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by the null filters they pass, to show where job inputs differ."""
    return messages.count_by_null_filters(read_records_for_parsing(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from RSVP time to log arrival, per partition."""
    return profiling.estimate_arrival_delays(read_records_for_parsing(spark, data_dir))


def declared_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each field's originally declared type against the values in the log."""
    return schema_checks.audit_declared_types(_read_log_shapes(spark, data_dir))


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field in the stored documents, including nested fields."""
    return schema_checks.infer_field_types(_read_store_shapes(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each field appears in the log, stored documents and declared schema."""
    return schema_checks.compare_fields(
        _read_store_shapes(spark, data_dir), _read_log_shapes(spark, data_dir)
    )


def preview_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten stored documents with their full and truncated bodies."""
    return first_documents(read_table(spark, data_dir, "rsvp_documents"))


def _read_log_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_document_shapes(
        read_records_for_parsing(spark, data_dir), messages.decode_record_value()
    )


def _read_store_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_document_shapes(
        read_documents_for_parsing(spark, data_dir), F.col("body")
    )
