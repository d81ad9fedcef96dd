"""Model scoring with column expressions, giving identical results in batch and streaming."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.numeric import sigmoid
from turnout.functions.times import epoch_day
from turnout.model import ResponseModel
from turnout.operators.joins import broadcast_if_small, cross_join_small
from turnout.operators.messages import (
    COORDINATE_FIELDS,
    TOP_LEVEL_FIELDS,
    TRAINING_FIELDS,
    has_integer_response,
    has_fields,
    parse_records,
)
from turnout.schemas import PARAMETER_COLUMNS, POSITION_COLUMNS

_MODEL_COLUMNS = {
    "model_id": "bigint",
    **dict.fromkeys([*PARAMETER_COLUMNS, "threshold"], "double"),
}


def with_model(df: DataFrame, model: ResponseModel | None) -> DataFrame:
    """Add a model's id and parameters as literal columns, or nulls if ``model`` is None."""
    values = {} if model is None else asdict(model)
    return df.withColumns(
        {
            name: F.lit(values.get(name)).cast(data_type)
            for name, data_type in _MODEL_COLUMNS.items()
        }
    )


def cross_join_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join rows with the model registry, adding each model's parameters as columns."""
    return cross_join_small(df, models.drop("saved_at"))


def join_model_as_of(replies: DataFrame, models: DataFrame) -> DataFrame:
    """Join each reply to the latest model as of its ``m_time``, dropping unmatched replies.

    Models are exploded to one row per active day, so a reply joins only to that day's models,
    regardless of registry size. Days after the last save are clamped to the day of that save.
    """
    # A model is active from its save time, rounded up to a millisecond, until the next one starts.
    from_ms = F.unix_millis("saved_at") + (
        F.pmod(F.unix_micros("saved_at"), 1000) > 0
    ).cast("int")
    until_ms = F.lead(from_ms).over(Window.orderBy("saved_at", "model_id"))
    active_days = F.sequence(
        epoch_day(F.col("from_ms")), epoch_day(F.coalesce("until_ms", "from_ms"))
    )
    models_by_day = (
        models.withColumns({"from_ms": from_ms, "until_ms": until_ms})
        .withColumn("day_no", F.explode(active_days))
        .drop("saved_at")
    )
    last_save_day = models.agg(F.max(epoch_day(from_ms))).scalar()
    return (
        replies.withColumn("day_no", F.least(epoch_day(F.col("m_time")), last_save_day))
        .join(broadcast_if_small(models_by_day), "day_no")
        .filter("from_ms <= m_time AND (until_ms IS NULL OR m_time < until_ms)")
        .drop("day_no", "from_ms", "until_ms")
    )


def margin() -> Column:
    """Compute the margin (log-odds) from the coordinate and model parameter columns."""
    return F.expr("intercept + coef_lat * group_lat + coef_lon * group_lon")


def with_scores(df: DataFrame) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction`` to rows with a model's parameters."""
    return (
        df.withColumn("margin", margin())
        .withColumn("probability", sigmoid(F.col("margin")))
        .withColumn(
            "prediction", (F.col("probability") > F.col("threshold")).cast("double")
        )
    )


def score(df: DataFrame, model: ResponseModel | None) -> DataFrame:
    """Score rows that have ``group_lat`` and ``group_lon``."""
    return with_scores(with_model(df, model))


def extract_scoring_inputs(
    records: DataFrame, use_declared_types: bool = False
) -> DataFrame:
    """Extract the fields needed for scoring from each log record.

    ``complete`` is true if no top-level field is null, and ``scorable`` also requires both
    coordinates. With ``use_declared_types``, a non-integer response counts as null.
    """
    fields = (*TOP_LEVEL_FIELDS, *TRAINING_FIELDS, "group.group_country")
    is_complete = has_fields(TOP_LEVEL_FIELDS)
    if use_declared_types:
        is_complete &= has_integer_response()
    return parse_records(records, fields).select(
        *POSITION_COLUMNS,
        "logged_at",
        "message.group.*",
        "message.response",
        is_complete.alias("complete"),
        (is_complete & has_fields(COORDINATE_FIELDS)).alias("scorable"),
    )


def disagreements(
    records: DataFrame, old: ResponseModel, new: ResponseModel
) -> DataFrame:
    """Return the scorable records for which the two models' predictions differ."""
    old_scores = score(
        extract_scoring_inputs(records).filter("scorable"), old
    ).withColumnsRenamed(
        {"probability": "old_probability", "prediction": "old_prediction"}
    )
    return (
        score(old_scores, new)
        .filter(F.col("prediction") != F.col("old_prediction"))
        .select(
            *POSITION_COLUMNS,
            "group_city",
            "response",
            "old_probability",
            F.col("probability").alias("new_probability"),
            F.col("prediction").alias("new_prediction"),
        )
    )
