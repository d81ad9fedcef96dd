"""Data profiling for training and scoring inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.labels import batch_label, online_label
from turnout.operators import sketches
from turnout.operators.examples import has_finite_location
from turnout.operators.messages import parse_records
from turnout.schemas import DEGREE_LIMITS
from turnout.session import materialize

_CELL_DEGREES = 10
_DELAY_PERCENTILES = (50, 95, 99)


def compare_label_rules(replies: DataFrame) -> DataFrame:
    """Compute each distinct response's frequency and compare its batch and online labels."""
    response_counts = replies.groupBy("response").agg(F.count("*").alias("n_rows"))
    batch = batch_label(F.col("response"))
    online = online_label(F.col("response"))
    return response_counts.select(
        "response",
        "n_rows",
        (F.col("n_rows") / replies.agg(F.count("*")).scalar()).alias("share"),
        batch.alias("batch_label"),
        online.alias("online_label"),
        batch.eqNullSafe(online).alias("agree"),
    )


def summarise_features(examples: DataFrame) -> DataFrame:
    """Compute each feature's mean, standard deviation, range and out-of-range count per label."""
    features = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("x"),
            F.lit(limit).alias("limit"),
        )
        for name, limit in DEGREE_LIMITS.items()
    ]
    return (
        examples.select(F.col("label").cast("int"), F.inline(F.array(*features)))
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("n_examples"),
            F.avg("x").alias("mean_value"),
            F.stddev_samp("x").alias("std_value"),
            F.min("x").alias("min_value"),
            F.max("x").alias("max_value"),
            F.count_if(F.abs("x") > F.col("limit")).alias("n_out_of_range"),
        )
    )


def compute_location_drift(
    archive_examples: DataFrame, live_examples: DataFrame
) -> DataFrame:
    """Compare the distributions of archive and live examples on a grid of ten-degree cells."""

    def assign_grid_cells(examples: DataFrame, is_live: bool) -> DataFrame:
        return examples.select(
            _grid_cell("group_lat").alias("lat_cell"),
            _grid_cell("group_lon").alias("lon_cell"),
            F.col("label").alias("live_label" if is_live else "archive_label"),
        )

    grid = materialize(
        assign_grid_cells(archive_examples, is_live=False)
        .unionByName(
            assign_grid_cells(live_examples, is_live=True), allowMissingColumns=True
        )
        .groupBy("lat_cell", "lon_cell")
        .agg(
            F.count("archive_label").alias("n_archive"),
            F.count("live_label").alias("n_live"),
            F.avg("archive_label").alias("archive_yes_rate"),
            F.avg("live_label").alias("live_yes_rate"),
        )
    )
    live_share, archive_share = (
        F.try_divide(name, grid.agg(F.sum(name)).scalar())
        for name in ("n_live", "n_archive")
    )
    return grid.withColumn("share_ratio", F.try_divide(live_share, archive_share))


def _grid_cell(feature: str) -> Column:
    """Return a coordinate's grid cell index, clamping out-of-range values to the edge cells."""
    limit = DEGREE_LIMITS[feature]
    clamped = F.least(
        F.greatest(F.col(feature), F.lit(-limit)), F.lit(limit - _CELL_DEGREES)
    )
    return F.floor(clamped / _CELL_DEGREES).cast("int")


def estimate_distinct_by_country(replies: DataFrame) -> DataFrame:
    """Estimate distinct replies, members and locations per country. Only sketches are shuffled."""
    location_hash = F.when(has_finite_location(), F.xxhash64("group_lat", "group_lon"))
    return sketches.aggregate_sketches(
        replies,
        ["group_country"],
        n_rsvps=sketches.approx_distinct_count(F.col("rsvp_id")),
        n_members=sketches.approx_distinct_count(F.col("member_id")),
        n_locations=sketches.approx_distinct_count(location_hash),
    )


def estimate_arrival_delays(records: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from event time to log arrival, per partition."""
    timestamped_df = parse_records(records, ["m_time"]).filter(
        F.col("message.m_time") >= 0
    )
    delay_ms = F.unix_millis("logged_at") - F.col("message.m_time")
    percentiles = sketches.approx_integer_percentiles(delay_ms, _DELAY_PERCENTILES)
    return sketches.aggregate_sketches(
        timestamped_df, ["log_partition"], delays=percentiles
    ).select(
        "log_partition",
        F.col("n_rows").alias("n_records"),
        *(
            F.col("delays")[i].alias(f"p{p}_ms")
            for i, p in enumerate(_DELAY_PERCENTILES)
        ),
    )
