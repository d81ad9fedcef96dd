"""Profiling of JSON documents by shape: the set of field paths and their types.

Documents vary far more in values than in structure, so Spark masks the values and counts the
resulting skeletons, with partial aggregation before the shuffle. Built-in functions cannot traverse
JSON of arbitrary depth, so each distinct skeleton is then traversed once in a Python worker.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.functions.json_text import to_json_skeleton

_SHAPES_SCHEMA = "n_documents bigint, fields array<struct<path string, keys array<string>, kind string>>"

_Field = tuple[str, tuple[str | None, ...], str]


class _BigInteger:
    """Placeholder for an integer that does not fit in 64 bits."""


_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    _BigInteger: "big_integer",
    float: "number",
    type(None): "null",
}


def count_document_shapes(df: DataFrame, json_col: Column) -> DataFrame:
    """Count valid JSON objects by their ``fields``. The same shape can appear in several rows.

    Each field has a JSON type (``kind``), the ``keys`` that lead to it, with null for an array
    element, and the equivalent dotted ``path``, such as ``group.group_tags[].tag_id``.
    """
    schema = StructType.fromDDL(_SHAPES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def count_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for row in batch.drop_null().to_pylist():
                if isinstance(document := _parse_json(row["skeleton"]), dict):
                    counts[frozenset(_fields(document))] += row["count"]
            shapes = [
                {"n_documents": n, "fields": list(fields)}
                for fields, n in counts.items()
            ]
            yield pa.RecordBatch.from_pylist(shapes, arrow_schema)

    return (
        df.groupBy(to_json_skeleton(json_col).alias("skeleton"))
        .count()
        .mapInArrow(count_shapes, schema)
    )


def _parse_json(text: str) -> object:
    """Parse JSON, replacing integers with type placeholders. Return None if parsing fails."""
    try:
        return json.loads(
            text, parse_int=_parse_int_placeholder, parse_constant=_reject_constant
        )
    except (ValueError, RecursionError):
        return None


def _parse_int_placeholder(digits: str) -> int | _BigInteger:
    fits_int64 = len(digits) <= len(str(-(2**63))) and -(2**63) <= int(digits) < 2**63
    return 0 if fits_int64 else _BigInteger()


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _fields(document: dict) -> Iterator[_Field]:
    stack = [("", (), document)]
    while stack:
        path, keys, value = stack.pop()
        if keys:
            yield path, keys, _JSON_TYPES[type(value)]
        if isinstance(value, list):
            stack += [(f"{path}[]", (*keys, None), element) for element in value]
        elif isinstance(value, dict):
            for raw_key, child in value.items():
                # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
                key = raw_key.encode(errors="replace").decode()
                stack.append((f"{path}.{key}" if keys else key, (*keys, key), child))
