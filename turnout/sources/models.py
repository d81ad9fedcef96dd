"""Saving and loading models.

A model location is one of:

* a model directory written by ``save_model``: numbered versions, each with a ``model.json``;
* a Spark ML pipeline directory with a ``VectorAssembler`` and a ``LogisticRegressionModel``;
* a model registry: a Parquet table matching ``schemas.MODEL_REGISTRY_SCHEMA``.
"""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import schemas
from turnout.model import ResponseModel
from turnout.sources.files import Location, VersionedDirectory, read_parquet

_MODEL_FILE = "model.json"


def check_can_save(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Raise ``FileExistsError`` if ``path`` already holds a model and ``overwrite`` is False."""
    if not overwrite and Location(spark, path).last_names("[!_]*", 1):
        raise FileExistsError(f"{path} already holds a model; ask to overwrite it")


def save_model(
    spark: SparkSession,
    model: ResponseModel,
    path: str,
    *,
    overwrite: bool = False,
    pipeline: PipelineModel | None = None,
) -> None:
    """Save a model as the current version in a model directory.

    Overwriting adds a version, so scoring jobs never see a partial write and earlier versions are
    retained. If a fitted ``pipeline`` is given, the version also loads as a Spark ML pipeline.
    """
    check_can_save(spark, path, overwrite)
    with VersionedDirectory(spark, path).publishing() as staging:
        if pipeline is not None:
            pipeline.save(staging.path)
        (staging / _MODEL_FILE).write_json(
            {
                "model_id": model.model_id,
                "features": schemas.FEATURE_COLUMNS,
                "coefficients": [model.coef_lat, model.coef_lon],
                "intercept": model.intercept,
                "threshold": model.threshold,
            }
        )


def load_model(spark: SparkSession, location: str) -> ResponseModel:
    """Load the current model from a location."""
    return load_latest_models(spark, location, 1)[0]


def load_latest_models(
    spark: SparkSession, location: str, count: int
) -> list[ResponseModel]:
    """Load up to ``count`` models, newest first. A missing ID defaults to the version number."""
    versions = VersionedDirectory(spark, location)
    if version_numbers := versions.newest_numbers(count):
        return [
            _load_version(versions, version_number)
            for version_number in version_numbers
        ]
    if not versions.folder.is_file() and (versions.folder / "metadata").exists():
        return [model_from_pipeline(PipelineModel.load(location))]
    models = get_latest_models(
        read_parquet(spark, location, schemas.MODEL_REGISTRY_SCHEMA), count
    )
    if not models:
        raise FileNotFoundError(f"no model in {location}")
    return models


def get_latest_models(registry_df: DataFrame, count: int) -> list[ResponseModel]:
    """Return the ``count`` registered models with the highest IDs, newest first."""
    rows = registry_df.drop("saved_at").orderBy(F.desc("model_id")).take(count)
    return [ResponseModel(**row.asDict()) for row in rows]


def model_from_pipeline(pipeline: PipelineModel) -> ResponseModel:
    """Extract model parameters from a fitted assembler and logistic regression pipeline."""
    assembler, regression = pipeline.stages
    return _model_from_coefficients(
        features=assembler.getInputCols(),
        coefficients=regression.coefficients.toArray().tolist(),
        intercept=regression.intercept,
        threshold=regression.getThreshold(),
    )


def _load_version(versions: VersionedDirectory, version_number: int) -> ResponseModel:
    model = _model_from_coefficients(
        **(versions[version_number] / _MODEL_FILE).read_json()
    )
    return replace(model, model_id=version_number) if model.model_id is None else model


def _model_from_coefficients(
    features: list[str], coefficients: list[float], **parameters
) -> ResponseModel:
    if sorted(features) != sorted(schemas.FEATURE_COLUMNS):
        raise ValueError(
            f"expected a model of {schemas.FEATURE_COLUMNS}, got one of {features}"
        )
    coef_by_feature = dict(zip(features, coefficients, strict=True))
    return ResponseModel(
        coef_by_feature["group_lat"], coef_by_feature["group_lon"], **parameters
    )
