"""Plans that evaluate the saved models on the typed archive."""

from pyspark.sql import DataFrame, SparkSession

from turnout.jobs.exports import ExportModelsJob, ScoreArchiveJob
from turnout.operators import quality, ranking
from turnout.operators.examples import extract_archive_examples
from turnout.plans.runs import RunContext
from turnout.sources.dataset import read_table


def score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every example with the current model and return the output table."""
    run = RunContext(spark, data_dir, "score-archive")
    job = ScoreArchiveJob(
        spark,
        typed_archive=run.table("rsvp_archive"),
        model=run.table("saved_models"),
        scores=run.folder("scores"),
    )
    return job.run()


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model, then summarise the reloaded models' archive predictions."""
    run = RunContext(spark, data_dir, "export-models")
    job = ExportModelsJob(
        spark, registry=run.table("saved_models"), models=run.folder("models")
    )
    return quality.summarise_predictions(_read_examples(spark, data_dir), job.run())


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each model's predicted probabilities to guide threshold selection."""
    return quality.estimate_probability_percentiles(
        _read_examples(spark, data_dir), _read_models(spark, data_dir)
    )


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return quality.compute_exact_auc(
        _read_examples(spark, data_dir), _read_models(spark, data_dir)
    )


def model_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC, with lower and upper bounds at most 0.01 apart."""
    return quality.compute_approx_auc(
        _read_examples(spark, data_dir), _read_models(spark, data_dir)
    )


def model_area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's area under the precision-recall curve and the positive label rate."""
    return quality.compute_area_under_pr(
        _read_examples(spark, data_dir), _read_models(spark, data_dir)
    )


def model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy and log loss, using its own threshold."""
    return quality.compute_confusion_metrics(
        _read_examples(spark, data_dir), _read_models(spark, data_dir)
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed positive rate per bin."""
    return quality.compute_calibration_bins(
        _read_examples(spark, data_dir), _read_models(spark, data_dir)
    )


def deployed_model_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics using the model that was deployed at the time of each RSVP."""
    return quality.evaluate_active_models_by_day(
        _read_examples(spark, data_dir), _read_models(spark, data_dir)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's full ROC curve, with one point per distinct margin."""
    label_counts = quality.count_labels_with_margins(
        _read_examples(spark, data_dir), _read_current_model(spark, data_dir)
    )
    points = ranking.roc_points(label_counts, ["model_id"])
    return points.select("point_no", "margin", "true_pos", "false_pos", "tpr", "fpr")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model at each decision threshold from 1% to 99%."""
    sweep = quality.sweep_thresholds(
        _read_examples(spark, data_dir), _read_current_model(spark, data_dir)
    )
    return sweep.drop("model_id")


def auc_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's area under the ROC curve per country."""
    label_counts = quality.count_labels_with_margins(
        _read_examples(spark, data_dir),
        _read_current_model(spark, data_dir),
        "group_country",
    )
    return ranking.compute_area_under_roc(label_counts, ["group_country"])


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_archive_examples(read_table(spark, data_dir, "rsvp_archive"))


def _read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def _read_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.get_current_model(_read_models(spark, data_dir))
