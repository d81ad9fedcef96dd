"""Schema inference for schemaless messages, and validation against the declared schema.

The ``shapes`` arguments are the output of ``count_document_shapes``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from turnout.schemas import DECLARED_MESSAGE_SCHEMA, MESSAGE_SCHEMA, iter_field_paths
from turnout.session import create_literal_df, materialize

# Maps each declared type to its name in reports and its compatible JSON types.
_DECLARED_TYPES = {
    StructType: ("object", ["object"]),
    StringType: ("text", ["string"]),
    LongType: ("integer", ["integer"]),
    DoubleType: ("number", ["integer", "big_integer", "number"]),
}
_FIELD_TYPES = {
    StructType: "object",
    StringType: "string",
    LongType: "integer",
    DoubleType: "number",
}
_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "integer": LongType(),
    "number": DoubleType(),
}


def infer_field_types(shapes: DataFrame) -> DataFrame:
    """Infer the type of each field at any depth and count the documents where it is non-null."""
    return _infer_types_by(shapes, "path").withColumnRenamed("path", "field_path")


def _infer_types_by(shapes: DataFrame, key_col: str) -> DataFrame:
    """Infer field types grouped by ``key_col``, which is either ``path`` or ``keys``."""
    # Array elements can give one field several types within a document. Each shape therefore emits
    # its types and its document count as separate entries, so each field is counted only once.
    type_entries = F.expr(
        f"transform(fields, f -> struct(f.{key_col}, f.kind, 0L AS n))"
    )
    non_null_fields = f"array_distinct(filter(fields, f -> f.kind != 'null').{key_col})"
    count_entries = F.expr(
        f"transform({non_null_fields}, id -> struct(id AS {key_col}, 'null' AS kind, n_documents AS n))"
    )
    json_type = F.expr(
        "CASE kind WHEN 'null' THEN NULL WHEN 'big_integer' THEN 'integer' ELSE kind END"
    )
    observed_types = F.array_sort(F.collect_set(json_type))
    inferred_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(observed_types == F.lit(["integer", "number"]), "number")
        .otherwise("string")
    )
    return (
        shapes.select(F.inline(F.concat(type_entries, count_entries)))
        .groupBy(key_col)
        .agg(
            inferred_type.alias("inferred_type"),
            (F.size(observed_types) > 1).alias("mixed"),
            F.sum("n").alias("n_documents"),
        )
    )


def build_field_table(
    shapes: DataFrame, known_schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Return the document schema as a table with one row per field, including nested fields.

    Each row has ``keys``, ``field_type`` and ``n_documents``. Known fields are always included and
    keep their types, as one quoted latitude would otherwise widen the whole column to string.
    """
    declared_fields = create_literal_df(
        shapes.sparkSession,
        [
            (path.split("."), _FIELD_TYPES[type(data_type)])
            for path, data_type in iter_field_paths(known_schema)
        ],
        "keys array<string>, declared_type string",
    )
    field_type = F.coalesce(F.max("declared_type"), F.max("inferred_type"))
    return (
        _infer_types_by(shapes, "keys")
        .unionByName(declared_fields, allowMissingColumns=True)
        .fillna(0, "n_documents")
        .groupBy("keys")
        .agg(field_type.alias("field_type"), F.sum("n_documents").alias("n_documents"))
    )


def build_schema(fields: DataFrame, paths: Iterable[str] | None = None) -> StructType:
    """Build a schema from ``build_field_table`` output, optionally pruned to dotted ``paths``.

    When pruning, only those paths and their ancestors are collected. Column names are
    case-insensitive, so the most frequent key is used when keys differ only in case.
    """
    if paths is not None:
        split_paths = [path.split(".") for path in paths]
        prefixes = [
            F.lit(keys[:depth])
            for keys in split_paths
            for depth in range(1, len(keys) + 1)
        ]
        fields = fields.filter(F.array_contains(F.array(*prefixes), F.col("keys")))
    children_by_parent: dict[tuple, dict[str | None, str]] = {}
    for row in fields.orderBy(F.desc("n_documents"), "keys").collect():
        *parent, key = row["keys"]
        children_by_parent.setdefault(tuple(parent), {})[key] = row.field_type

    def build_data_type(keys: tuple, field_type: str) -> DataType:
        children = children_by_parent.get(keys, {})
        if field_type == "array" and None in children:
            return ArrayType(build_data_type((*keys, None), children[None]))
        if keys and not (field_type == "object" and children):
            return _SCALAR_TYPES.get(field_type, StringType())
        names: dict[str, str] = {}
        for name in filter(None, children):
            names.setdefault(name.upper().casefold(), name)
        columns = sorted(names.values())
        return StructType(
            [
                StructField(key, build_data_type((*keys, key), children[key]))
                for key in columns
            ]
        )

    return build_data_type((), "object")


def audit_declared_types(
    shapes: DataFrame, schema: StructType = DECLARED_MESSAGE_SCHEMA
) -> DataFrame:
    """Count the documents with a compatible, incompatible or missing value per declared field."""
    declared_fields = create_literal_df(
        shapes.sparkSession,
        [
            (path, path.split("."), *_DECLARED_TYPES[type(data_type)])
            for path, data_type in iter_field_paths(schema)
        ],
        "field_path string, keys array<string>, declared_type string, fitting array<string>",
    )
    shapes = materialize(shapes)
    type_counts = (
        shapes.select("n_documents", F.inline("fields"))
        .filter(F.col("kind") != "null")
        .groupBy("keys", "kind")
        .agg(F.sum("n_documents").alias("n_documents"))
    )
    total_documents = shapes.agg(F.coalesce(F.sum("n_documents"), F.lit(0))).scalar()
    is_compatible = F.array_contains("fitting", F.col("kind"))
    return (
        declared_fields.join(type_counts, "keys", "left")
        .groupBy("field_path", "declared_type")
        .agg(
            F.sum(F.when(is_compatible, F.col("n_documents")).otherwise(0)).alias(
                "n_fit"
            ),
            F.sum(F.when(~is_compatible, F.col("n_documents")).otherwise(0)).alias(
                "n_misfit"
            ),
        )
        .withColumn("n_missing", total_documents - F.col("n_fit") - F.col("n_misfit"))
    )


def compare_fields(
    stored_shapes: DataFrame,
    live_shapes: DataFrame,
    schema: StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Compare the top two levels of keys in stored documents and live records, including nulls."""
    paths = F.expr("""array_distinct(transform(
            filter(fields, f -> size(f.keys) <= 2 AND element_at(f.keys, -1) IS NOT NULL),
            f -> f.path))""")
    all_shapes = stored_shapes.unionByName(
        live_shapes.withColumnRenamed("n_documents", "n_records"),
        allowMissingColumns=True,
    )
    status = (
        F.when(F.col("n_documents") == 0, "new")
        .when(F.col("n_records") == 0, "gone")
        .otherwise("kept")
    )
    is_declared = F.col("field_path").isin(
        [path for path, _ in iter_field_paths(schema)]
    )
    return (
        all_shapes.fillna(0)
        .withColumn("field_path", F.explode(paths))
        .groupBy("field_path")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_records").alias("n_records"),
        )
        .select(
            "field_path",
            is_declared.alias("declared"),
            "n_documents",
            "n_records",
            status.alias("status"),
        )
    )
