"""Training jobs for the model that predicts an RSVP response from the group's location."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.functions.splits import is_train_by_random_split, is_train_by_key_split
from turnout.jobs.base import TypedArchiveJob
from turnout.model import ResponseModel
from turnout.operators import ranking
from turnout.operators.examples import (
    extract_archive_examples,
    count_labels_by_location,
    extract_message_examples,
)
from turnout.operators.fitting import FitResult, fit_model
from turnout.operators.group_fitting import fit_groups
from turnout.operators.messages import TRAINING_FIELDS
from turnout.operators.previews import PREVIEW_ROWS
from turnout.operators.schema_checks import build_field_table, build_schema
from turnout.operators.scoring import score, with_model
from turnout.operators.shapes import count_document_shapes
from turnout.schemas import (
    FEATURE_COLUMNS,
    MESSAGE_SCHEMA,
    MODEL_REGISTRY_SCHEMA,
    PARAMETER_COLUMNS,
)
from turnout.session import materialize
from turnout.settings import Job, output, setting
from turnout.sources.files import read_parquet
from turnout.sources.models import check_can_save, get_latest_models, save_model
from turnout.sources.outputs import AppendTable, ReplaceTable
from turnout.sources.stores import open_store

logger = logging.getLogger(__name__)


def compute_holdout_auc(counts: DataFrame, model: ResponseModel | None) -> float | None:
    """Compute the model's ROC AUC on the per-location label counts where ``is_train`` is false."""
    if model is None:
        return None
    scored = score(counts.filter(~F.col("is_train")), model)
    auc_row = ranking.compute_area_under_roc(scored, ["is_train"]).first()
    return auc_row.auc if auc_row else None


def fit_and_evaluate(counts: DataFrame) -> tuple[FitResult, float | None]:
    """Fit on the materialized label counts marked ``is_train`` and evaluate on the rest."""
    fit_result = fit_model(counts.filter("is_train"))
    auc = compute_holdout_auc(counts, fit_result.model)
    logger.info(
        "metric: %s, larger is better: %s, value: %s",
        ranking.METRIC_NAME,
        ranking.LARGER_IS_BETTER,
        auc,
    )
    return fit_result, auc


@dataclass
class _ModelSavingJob(Job):
    model: str = output("model folder to save to")
    overwrite: bool = setting(
        "replace the model if the folder already holds one", False
    )

    def _save(self, fit_result: FitResult) -> None:
        if fit_result.model is None:
            logger.warning(
                "no model saved: the training examples do not have both labels"
            )
            return
        save_model(
            self.spark,
            fit_result.model,
            self.model,
            overwrite=self.overwrite,
            pipeline=fit_result.pipeline,
        )
        logger.info("saved %s to %s", fit_result.model, self.model)


@dataclass
class TrainJob(_ModelSavingJob):
    """Train on a random 80% of the stored documents, evaluate on the rest, and save the model."""

    documents: str = setting(
        "the document store: a path or mongodb://host/database.collection"
    )
    seed: int = setting("chooses the random split", 0)
    infer_schema: bool = setting(
        "find the schema from the documents, in one more pass", True
    )
    preview: bool = setting("print some documents, training rows and predictions", True)

    def run(self) -> DataFrame:
        """Return every example with its train/test flag, score, model parameters and AUC."""
        check_can_save(self.spark, self.model, self.overwrite)
        store = open_store(self.spark, self.documents)
        documents = store.for_parsing(store.read())
        schema = self._schema_of(documents)
        is_train = is_train_by_random_split(F.col("doc_id"), self.seed).alias(
            "is_train"
        )
        examples = materialize(
            extract_message_examples(documents, F.col("body"), schema).select(
                "doc_id", "group_city", *FEATURE_COLUMNS, "label", is_train
            )
        )
        if self.preview:
            store.read().limit(PREVIEW_ROWS).show(truncate=False)
            examples.filter("is_train").show()

        fit_result, auc = fit_and_evaluate(
            materialize(count_labels_by_location(examples, "is_train"))
        )
        self._save(fit_result)
        scored = score(examples, fit_result.model)
        output_cols = [*examples.columns, "probability", "prediction"]
        if self.preview:
            scored.filter(~F.col("is_train")).select(*output_cols).show(truncate=False)
        return scored.select(
            *output_cols, *PARAMETER_COLUMNS, F.lit(auc).cast("double").alias("auc")
        )

    @property
    def fields(self) -> ReplaceTable:
        """The table holding the full inferred document schema, stored next to the model."""
        return ReplaceTable(self.spark, f"{self.model.rstrip('/')}-fields")

    def _schema_of(self, documents: DataFrame) -> StructType:
        if not self.infer_schema:
            return MESSAGE_SCHEMA
        fields = self.fields.replace(
            build_field_table(count_document_shapes(documents, F.col("body")))
        )
        if logger.isEnabledFor(logging.INFO):
            field_path = F.array_join("keys", ".", "[]")
            for row in (
                fields.orderBy("keys")
                .select(field_path, "field_type")
                .toLocalIterator()
            ):
                logger.info("document field %s: %s", *row)
        return build_schema(fields, TRAINING_FIELDS)


@dataclass
class FitArchiveJob(_ModelSavingJob, TypedArchiveJob):
    """Fit the production model on all examples in the typed archive and save it."""

    def run(self) -> DataFrame:
        """Return one row with the example counts, model parameters and final objective value."""
        check_can_save(self.spark, self.model, self.overwrite)
        counts = materialize(
            count_labels_by_location(extract_archive_examples(self.archive()))
        )
        fit_result = fit_model(counts)
        self._save(fit_result)
        totals = counts.selectExpr(
            "sum(n_pos + n_neg) AS n_examples", "sum(n_pos) AS n_yes"
        )
        objective = F.lit(fit_result.objective).cast("double").alias("objective")
        return with_model(totals.fillna(0), fit_result.model).select(
            *totals.columns, *PARAMETER_COLUMNS, objective
        )


@dataclass
class FitPerCountryJob(TypedArchiveJob):
    """Fit a separate model for each country that has both positive and negative examples."""

    models: str = output("folder for the table of models, one row per country")

    def run(self) -> DataFrame:
        examples = extract_archive_examples(self.archive()).dropna(
            subset="group_country"
        )
        country_models = fit_groups(
            count_labels_by_location(examples, "group_country"), ["group_country"]
        )
        return ReplaceTable(self.spark, self.models).replace(
            country_models.drop("penalty")
        )


@dataclass
class PromoteJob(TypedArchiveJob):
    """Retrain, and register the new model only if its holdout AUC beats the current model's."""

    registry: str = setting("Parquet table of the saved models")
    working_registry: str = output(
        "copy of the registry that grows by the promoted models"
    )

    def run(self) -> DataFrame:
        """Return one row that describes the comparison and its outcome."""
        working_registry = AppendTable(
            self.spark, self.working_registry, MODEL_REGISTRY_SCHEMA
        )
        working_registry.append(
            read_parquet(self.spark, self.registry, MODEL_REGISTRY_SCHEMA), "copy"
        )
        [current_model] = get_latest_models(working_registry.read(), 1)

        examples = extract_archive_examples(self.archive()).dropna(subset="rsvp_id")
        is_train = is_train_by_key_split(F.col("rsvp_id")).alias("is_train")
        counts = materialize(count_labels_by_location(examples, is_train))
        fit_result, new_auc = fit_and_evaluate(counts)
        current_auc = compute_holdout_auc(counts, current_model)

        promoted = new_auc is not None and new_auc > current_auc
        serving_model = (
            replace(fit_result.model, model_id=current_model.model_id + 1)
            if promoted
            else current_model
        )
        if promoted:
            saved_at_df = self.spark.sql("SELECT current_timestamp() AS saved_at")
            entry = with_model(saved_at_df, serving_model).select(
                *working_registry.read().columns
            )
            working_registry.append(entry, f"model-{serving_model.model_id}")
        logger.info("serving model %d (promoted: %s)", serving_model.model_id, promoted)

        split_sizes = counts.selectExpr(
            "sum(n_pos + n_neg) FILTER (WHERE is_train) AS n_train",
            "sum(n_pos + n_neg) FILTER (WHERE NOT is_train) AS n_test",
        )
        return with_model(split_sizes.fillna(0), fit_result.model).select(
            *split_sizes.columns,
            *PARAMETER_COLUMNS,
            F.lit(new_auc).cast("double").alias("new_auc"),
            F.lit(current_auc).cast("double").alias("current_auc"),
            F.lit(promoted).alias("promoted"),
            F.lit(serving_model.model_id).cast("bigint").alias("serving_model_id"),
        )
