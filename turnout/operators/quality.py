"""Evaluation metrics for registered models on labelled examples.

Functions that take examples and a model registry return metrics per ``model_id``. They scan the
examples once, regardless of the number of models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.labels import LABEL_RULES
from turnout.functions.numeric import total_log_loss
from turnout.functions.times import utc_day
from turnout.operators import ranking, sketches
from turnout.operators.examples import count_labels_by_location
from turnout.operators.scoring import (
    margin,
    cross_join_models,
    join_model_as_of,
    with_scores,
)
from turnout.session import create_literal_df, materialize

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
_CALIBRATION_BINS = 10
_CONFUSION_COLUMNS = ["true_pos", "false_pos", "true_neg", "false_neg"]


def get_current_model(models: DataFrame) -> DataFrame:
    """Return the registry row with the highest ``model_id``."""
    return models.orderBy(F.desc("model_id")).limit(1)


def count_labels_with_margins(
    examples: DataFrame, models: DataFrame, *keys: str
) -> DataFrame:
    """Count labels per location and add each model's margin, as input for ``ranking``."""
    return cross_join_models(
        count_labels_by_location(examples, *keys), models
    ).withColumn("margin", margin())


def compute_exact_auc(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    auc_by_model = ranking.compute_area_under_roc(
        count_labels_with_margins(examples, models), ["model_id"]
    )
    return _left_join_model_metrics(models, auc_by_model, ["n_pos", "n_neg"]).select(
        "model_id",
        F.lit(ranking.METRIC_NAME).alias("metric_name"),
        F.lit(ranking.LARGER_IS_BETTER).alias("larger_is_better"),
        "n_pos",
        "n_neg",
        "auc",
    )


def compute_approx_auc(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Estimate the area under the ROC curve with guaranteed bounds, without sorting the margins."""
    counts = count_labels_with_margins(examples, models)
    auc_bounds = ranking.estimate_area_under_roc(
        counts, ["model_id"], centre=F.col("intercept")
    )
    return _left_join_model_metrics(models, auc_bounds, ["n_pos", "n_neg"]).selectExpr(
        "model_id", "n_pos + n_neg AS n_examples", "auc", "auc_low", "auc_high"
    )


def compute_area_under_pr(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the area under the precision-recall curve."""
    metrics = ranking.area_under_pr(
        count_labels_with_margins(examples, models), ["model_id"]
    )
    return _left_join_model_metrics(models, metrics, [])


def compute_confusion_metrics(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and log loss, using each model's own threshold."""
    metrics = (
        _scored(examples, models)
        .groupBy("model_id")
        .agg(
            F.expr("count_if(prediction = 1 AND label = 1) AS true_pos"),
            F.expr("count_if(prediction = 1 AND label = 0) AS false_pos"),
            F.expr("count_if(prediction = 0 AND label = 0) AS true_neg"),
            F.expr("count_if(prediction = 0 AND label = 1) AS false_neg"),
            F.expr("count_if(prediction = label) / count(*) AS accuracy"),
            _mean_log_loss(),
        )
    )
    return _left_join_model_metrics(models, metrics, _CONFUSION_COLUMNS)


def summarise_predictions(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Return each model's parameters, positive prediction count and mean probability."""
    metrics = (
        _scored(examples, models)
        .groupBy("model_id")
        .agg(
            F.count("*").alias("n_examples"),
            F.count_if(F.col("prediction") == 1).alias("n_predicted_yes"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    return models.join(metrics, "model_id", "left").fillna(
        0, ["n_examples", "n_predicted_yes"]
    )


def compute_calibration_bins(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the mean probability and observed positive rate in ten probability bins."""
    bin_index = F.least(
        F.floor(F.col("probability") * _CALIBRATION_BINS), F.lit(_CALIBRATION_BINS - 1)
    )
    return (
        _scored(examples, models)
        .groupBy("model_id", bin_index.cast("int").alias("bin_no"))
        .agg(
            F.count("*").alias("n_examples"),
            F.avg("probability").alias("mean_probability"),
            F.avg("label").alias("yes_rate"),
        )
    )


def estimate_probability_percentiles(
    examples: DataFrame, models: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the predicted probability for each label."""
    scored = _scored(examples, models).withColumn("label", F.col("label").cast("int"))
    percentile_agg = sketches.approx_percentiles(F.col("probability"), percentiles)
    return (
        sketches.aggregate_sketches(scored, ["model_id", "label"], score=percentile_agg)
        .withColumn("pct", F.lit(list(percentiles)))
        .select("model_id", "label", "n_rows", F.inline(F.arrays_zip("pct", "score")))
        .selectExpr("model_id", "label", "pct", "n_rows AS n_examples", "score")
    )


def sweep_thresholds(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the confusion matrix and F1 at thresholds from 1% to 99%, and flag the best one.

    Each example is counted once, at the highest threshold it exceeds. The counts at any
    threshold are then cumulative sums over about a hundred rows.
    """
    nearest_pct = F.rint(F.col("probability") * 100)
    highest_exceeded = F.when(
        F.col("probability") > nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    binned = _scored(examples, models).select(
        "model_id", highest_exceeded.try_cast("int").alias("threshold_pct"), "label"
    )
    all_thresholds = models.select(
        "model_id", F.explode(F.sequence(F.lit(1), F.lit(99))).alias("threshold_pct")
    )
    histogram = (
        binned.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("model_id", "threshold_pct")
        .agg(
            F.expr("count_if(label = 1) AS n_pos"),
            F.expr("count_if(label = 0) AS n_neg"),
        )
    )

    model_window = Window.partitionBy("model_id")
    cumulative_window = model_window.orderBy(F.desc("threshold_pct"))
    true_pos = F.sum("n_pos").over(cumulative_window)
    false_pos = F.sum("n_neg").over(cumulative_window)
    f1 = F.expr(
        "coalesce(try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg), 0)"
    )
    rank = F.row_number().over(model_window.orderBy(F.desc("f1"), "threshold_pct"))
    return (
        histogram.select(
            "model_id",
            "threshold_pct",
            true_pos.alias("true_pos"),
            false_pos.alias("false_pos"),
            (F.sum("n_neg").over(model_window) - false_pos).alias("true_neg"),
            (F.sum("n_pos").over(model_window) - true_pos).alias("false_neg"),
        )
        .filter(F.col("threshold_pct").between(1, 99))
        .withColumn("f1", f1)
        .withColumn("is_best", rank == 1)
    )


def evaluate_active_models_by_day(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Compute daily metrics, scoring each reply with the model active at its event time."""
    dated_examples = examples.withColumn("reply_day", utc_day(F.col("m_time"))).dropna(
        subset="reply_day"
    )
    return (
        with_scores(join_model_as_of(dated_examples, models))
        .groupBy("reply_day", "model_id")
        .agg(
            F.count("*").alias("n_examples"),
            F.expr("count_if(prediction = label) AS n_correct"),
            _mean_log_loss(),
        )
    )


def compare_by_label_rule(scores: DataFrame) -> DataFrame:
    """Evaluate scored rows against their ``response`` column under each label rule."""
    labels = [
        F.struct(
            F.lit(name).alias("label_rule"), rule(F.col("response")).alias("label")
        )
        for name, rule in LABEL_RULES.items()
    ]
    counts = materialize(
        scores.select("margin", "prediction", F.inline(F.array(*labels)))
        .groupBy("label_rule", "margin")
        .agg(
            F.expr("count_if(label = 1) AS n_pos"),
            F.expr("count_if(label = 0) AS n_neg"),
            F.expr("count_if(label = prediction) AS n_correct"),
        )
    )
    rules = create_literal_df(
        scores.sparkSession, list(zip(LABEL_RULES)), "label_rule string"
    )
    correct_counts = counts.groupBy("label_rule").agg(
        F.sum("n_correct").alias("n_correct")
    )
    return (
        rules.join(correct_counts, "label_rule", "left")
        .join(
            ranking.compute_area_under_roc(counts, ["label_rule"]), "label_rule", "left"
        )
        .fillna(0, ["n_pos", "n_neg", "n_correct"])
        .selectExpr(
            "label_rule", "n_pos + n_neg AS n_scored", "n_pos", "n_correct", "auc"
        )
    )


def _scored(examples: DataFrame, models: DataFrame) -> DataFrame:
    return with_scores(cross_join_models(examples, models))


def _mean_log_loss() -> Column:
    label = F.col("label")
    return F.avg(total_log_loss(F.col("margin"), label, 1 - label)).alias("log_loss")


def _left_join_model_metrics(
    models: DataFrame, metrics: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Left join metrics to models, so a model with no examples gets a row with counts of 0."""
    joined = models.select("model_id").join(metrics, "model_id", "left")
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in count_columns}
    )
