"""Row previews for manual inspection. Rows are ordered by key, so previews are deterministic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.schemas import FEATURE_COLUMNS, POSITION_COLUMNS

PREVIEW_ROWS = 10
_TRUNCATE_LENGTH = 20
_ELLIPSIS = "..."

BATCH_POINTS_SCHEMA = """
    batch_ms bigint, log_partition bigint, log_offset bigint, label double, group_lat double,
    group_lon double
"""
BATCH_POINT_COLUMNS = ("batch_ms", *POSITION_COLUMNS, "label", *FEATURE_COLUMNS)


def first_documents(documents: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first documents by ``doc_id``, with row numbers and full and truncated bodies."""
    truncated = F.concat(
        F.substring("body", 1, _TRUNCATE_LENGTH - len(_ELLIPSIS)), F.lit(_ELLIPSIS)
    )
    short_body = F.when(F.length("body") > _TRUNCATE_LENGTH, truncated).otherwise(
        F.col("body")
    )
    return (
        documents.orderBy("doc_id")
        .limit(n_rows)
        .select(
            "doc_id",
            F.row_number().over(Window.orderBy("doc_id")).alias("row_no"),
            "body",
            short_body.alias("short_body"),
        )
    )


def preview_candidates(points: DataFrame) -> DataFrame:
    """Return each batch's preview rows as ``BATCH_POINTS_SCHEMA``, plus one for ``has_more``."""
    return _rank_preview_rows(points).drop("row_no")


def preview_batches(points: DataFrame) -> DataFrame:
    """Return the first points of each batch by partition and offset, with a ``has_more`` flag."""
    has_more = F.max("row_no").over(Window.partitionBy("batch_ms")) > PREVIEW_ROWS
    return (
        _rank_preview_rows(points)
        .select(
            "batch_ms",
            "row_no",
            *POSITION_COLUMNS,
            "label",
            *FEATURE_COLUMNS,
            has_more.alias("has_more")
        )
        .filter(F.col("row_no") <= PREVIEW_ROWS)
    )


def _rank_preview_rows(points: DataFrame) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle, so no task receives a whole batch.
    row_no = F.row_number().over(
        Window.partitionBy("batch_ms").orderBy(*POSITION_COLUMNS)
    )
    ranked_df = points.select(*BATCH_POINT_COLUMNS, row_no.alias("row_no"))
    return ranked_df.filter(F.col("row_no") <= PREVIEW_ROWS + 1)
