"""Tests for inferring the schema used to read training documents. All documents are synthetic."""

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.made_up import EDGE_CASE_REPLIES
from turnout.operators.messages import with_parsed_message
from turnout.operators.schema_checks import build_field_table, build_schema
from turnout.operators.shapes import count_document_shapes
from turnout.schemas import MESSAGE_SCHEMA, iter_field_paths, prune_schema
from turnout.session import create_literal_df

KNOWN_SCHEMA = prune_schema(MESSAGE_SCHEMA, ["group.group_lat"])


def infer_fields(
    spark, documents: list[dict], known_schema: StructType = KNOWN_SCHEMA
) -> DataFrame:
    bodies_df = create_literal_df(
        spark, [(json.dumps(d),) for d in documents], "body string"
    )
    return build_field_table(
        count_document_shapes(bodies_df, F.col("body")), known_schema
    )


def test_inferred_fields_are_added_and_known_fields_keep_their_types(spark):
    documents = [
        {
            "group": {"group_lat": "north", "open": True},
            "fee": 1,
            "note": 1,
            "tags": [{"id": 1}],
        },
        {"fee": 2.5, "note": "free"},
    ]
    assert build_schema(infer_fields(spark, documents)).simpleString() == (
        "struct<fee:double,group:struct<group_lat:double,open:boolean>,"
        "note:string,tags:array<struct<id:bigint>>>"
    )


def test_field_listing_and_selection_are_case_sensitive(spark):
    fields_df = infer_fields(
        spark, [{"GROUP": 1, "Fee": "x"}, {"GROUP": 1, "fee": 1}, {"fee": 1}]
    )
    assert fields_df.count() == 5
    selected_schema = build_schema(fields_df, ["group.group_lat", "fee"])
    assert (
        selected_schema.simpleString()
        == "struct<fee:bigint,group:struct<group_lat:double>>"
    )
    assert (
        build_schema(fields_df, ["Fee", "fee"]).simpleString() == "struct<fee:bigint>"
    )


def test_wide_and_deeply_nested_schemas_include_all_fields(spark):
    nested_document = reduce(lambda acc, _: {"in": acc}, range(30), 1)
    fields_df = infer_fields(
        spark, [nested_document, *({f"rare_{i}": 1} for i in range(700))], StructType()
    )
    assert (
        fields_df.count() == len(list(iter_field_paths(build_schema(fields_df)))) == 730
    )


def test_edge_case_documents_parse_with_inferred_schema(spark):
    bodies_df = create_literal_df(spark, list(zip(EDGE_CASE_REPLIES)), "body string")
    schema = build_schema(
        build_field_table(count_document_shapes(bodies_df, F.col("body")))
    )
    assert set(dict(iter_field_paths(schema))) > set(
        dict(iter_field_paths(MESSAGE_SCHEMA))
    )
    parsed = with_parsed_message(bodies_df, F.col("body"), schema).collect()
    assert all(row.message is not None for row in parsed)
