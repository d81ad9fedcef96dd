"""Validation of the training procedure: k-fold cross-validation and a weekly backtest."""

import statistics
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.times import utc_week
from turnout.operators.examples import count_labels_by_location
from turnout.operators.group_fitting import fit_expanding_window, fit_groups
from turnout.operators.joins import broadcast_if_small
from turnout.operators.ranking import compute_area_under_roc
from turnout.operators.scoring import margin
from turnout.schemas import FEATURE_COLUMNS, PARAMETER_COLUMNS
from turnout.session import create_literal_df, materialize

PENALTY_EXPONENTS = (-5, -3, -1)


def cross_validate(
    examples: DataFrame,
    penalty_exponents: Sequence[int] = PENALTY_EXPONENTS,
    n_folds: int = 3,
) -> DataFrame:
    """Fit and evaluate a model for each fold and each penalty ``10 ** exponent``, all at once.

    Folds are assigned by ``rsvp_id``, so a reply's duplicates and versions cannot leak across them.
    ``is_best`` flags the penalty with the highest mean ROC AUC; ties go to the smallest penalty.
    """
    keys = ["penalty", "fold"]
    penalties = {exponent: 10.0**exponent for exponent in penalty_exponents}
    grid = create_literal_df(
        examples.sparkSession,
        [(*penalty, fold) for penalty in penalties.items() for fold in range(n_folds)],
        "penalty_exp int, penalty double, fold int",
    )
    counts = materialize(
        _count_labels_by_fold(examples.dropna(subset="rsvp_id"), n_folds)
    )
    fold_sizes = counts.groupBy("fold").agg(
        F.expr("sum(n_pos + n_neg) FILTER (WHERE is_train) AS n_train"),
        F.expr("sum(n_pos + n_neg) FILTER (WHERE NOT is_train) AS n_test"),
    )
    fitted = fit_groups(counts.filter("is_train"), ["fold"], list(penalties.values()))
    models = broadcast_if_small(fitted.select(*keys, *PARAMETER_COLUMNS))
    test_scores = (
        counts.filter("NOT is_train")
        .join(models, "fold")
        .withColumn("margin", margin())
    )
    results = materialize(
        grid.join(fold_sizes, "fold", "left")
        .join(models, keys, "left")
        .join(compute_area_under_roc(test_scores, keys), keys, "left")
        .fillna(0, ["n_train", "n_test"])
        .select("penalty_exp", "fold", "n_train", "n_test", *PARAMETER_COLUMNS, "auc")
    )

    fold_aucs = dict(
        results.groupBy("penalty_exp").agg(F.collect_list("auc")).collect()
    )
    best_exponent = max(
        sorted(fold_aucs),
        key=lambda exponent: statistics.mean(fold_aucs[exponent] or [-1]),
    )
    return results.withColumn("is_best", F.col("penalty_exp") == best_exponent)


def backtest_weekly(examples: DataFrame) -> DataFrame:
    """For each week, fit a model on all earlier replies and evaluate it on that week's replies."""
    dated_examples = examples.withColumn(
        "week_start", utc_week(F.col("m_time"))
    ).dropna(subset="week_start")
    counts = materialize(count_labels_by_location(dated_examples, "week_start"))
    # The number of models is bounded: the years 1970 to 9999 have fewer than 420,000 weeks.
    fitted = fit_expanding_window(counts, "week_start")
    models = broadcast_if_small(
        fitted.selectExpr("week_start", "n_examples AS n_train", *PARAMETER_COLUMNS)
    )
    test_scores = counts.join(models, "week_start").withColumn("margin", margin())
    return (
        compute_area_under_roc(test_scores, ["week_start"])
        .join(models, "week_start")
        .selectExpr(
            "week_start",
            "n_train",
            "n_pos + n_neg AS n_test",
            *PARAMETER_COLUMNS,
            "auc"
        )
    )


def _count_labels_by_fold(examples: DataFrame, n_folds: int) -> DataFrame:
    """Count labels per location for each fold's train and test splits, flagged by ``is_train``."""

    def count_split_labels(fold: int, is_train: bool) -> Column:
        in_split = (F.pmod("rsvp_id", n_folds) != fold) == is_train
        return F.struct(
            F.lit(fold).alias("fold"),
            F.lit(is_train).alias("is_train"),
            F.count_if(in_split & (F.col("label") == 1)).alias("n_pos"),
            F.count_if(in_split & (F.col("label") == 0)).alias("n_neg"),
        )

    split_counts = [
        count_split_labels(fold, is_train)
        for fold in range(n_folds)
        for is_train in (True, False)
    ]
    return (
        examples.groupBy(*FEATURE_COLUMNS)
        .agg(F.array(*split_counts).alias("sides"))
        .select(*FEATURE_COLUMNS, F.inline("sides"))
        .filter(F.col("n_pos") + F.col("n_neg") > 0)
    )
