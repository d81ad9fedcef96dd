"""Tests for strict JSON parsing. All inputs are synthetic, and many are deliberately malformed."""

import itertools
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.checks import parse_message
from tests.made_up import (
    INVALID_PAYLOADS,
    LARGEST,
    EDGE_CASE_REPLIES,
    SMALLEST,
    make_typical_replies,
)
from turnout.functions.json_text import (
    is_json,
    parse_json_object,
    to_json_skeleton,
    decode_utf8,
)
from turnout.schemas import MESSAGE_SCHEMA, prune_schema
from turnout.session import create_literal_df

SMALL_SCHEMA = "i bigint, d double, s string, b boolean, a array<bigint>, o struct<i bigint, s string>"


def parse_with_spark(spark, texts: list[str], schema: StructType) -> list[dict | None]:
    df = create_literal_df(spark, list(zip(texts)), "text string")
    parsed = df.select(parse_json_object(F.col("text"), schema)).collect()
    return [
        None if value is None else value.asDict(recursive=True) for (value,) in parsed
    ]


def assert_matches_python_parser(spark, texts: list[str], schema: StructType) -> None:
    for text, actual in zip(texts, parse_with_spark(spark, texts, schema), strict=True):
        assert actual == parse_message(text, schema), text


@pytest.mark.parametrize("paths", [None, ["rsvp_id"], ["venue", "group.group_lat"], []])
def test_edge_case_messages_match_python_parser(spark, paths):
    texts = [
        text for text in INVALID_PAYLOADS + EDGE_CASE_REPLIES if isinstance(text, str)
    ]
    assert_matches_python_parser(
        spark,
        texts,
        MESSAGE_SCHEMA if paths is None else prune_schema(MESSAGE_SCHEMA, paths),
    )


def test_malformed_json_parses_to_null(spark):
    texts = [
        *(
            '{"i":1,}',
            '{"i":01}',
            '{"d":NaN}',
            '{"d":-Infinity}',
            '{"i":+1}',
            '{"d":.5}',
        ),
        *(
            '{"z":"\\x"}',
            '{"z":"a\tb"}',
            '{"z":tru}',
            '{"o":{"i":tru}}',
            "{i:1}",
            "{/**/}",
        ),
        *("﻿{}", " {}", "{}\0", '{}],"x":[{}', "{},null", "{},{}]}", "{}]"),
    ]
    assert parse_with_spark(spark, texts, StructType.fromDDL(SMALL_SCHEMA)) == [
        None
    ] * len(texts)


def test_duplicate_keys_use_last_value(spark):
    texts = [
        '{"i":1,"i":2}',
        '{"i":1,"i":"1"}',
        '{"i":"x","i":3}',
        '{"i":1,"\\u0069":null}',
        '{"o":{"i":1},"o":{"s":"x"}}',
        '{"o":{"i":1},"o":"{\\"i\\":1}"}',
        '{"o":{"i":1,"i":[1]},"s":{"i":"~"}}',
    ]
    assert_matches_python_parser(spark, texts, StructType.fromDDL(SMALL_SCHEMA))


def test_long_strings_are_not_truncated(spark):
    name = 'a "quoted" \\ word ' * 100_000
    texts = [json.dumps({"s": name}), json.dumps({"s": name, "i": "mistyped"})]
    assert [
        row["s"]
        for row in parse_with_spark(spark, texts, StructType.fromDDL(SMALL_SCHEMA))
    ] == [name] * 2


def test_is_json_accepts_exactly_one_value_of_any_type(spark):
    expected = {"null": True, " 4 ": True, "[1]": True, '""': True}
    expected |= {
        "": False,
        "1 2": False,
        "1,2": False,
        "1]": False,
        "NaN": False,
        None: False,
    }
    df = create_literal_df(spark, list(zip(expected)), "text string")
    assert dict(df.select("text", is_json(F.col("text"))).collect()) == expected


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    values = ["é\U0001f600".encode(), b"", b"\xc3", b"\xc0\xaf", b"\xed\xa0\x80", None]
    df = create_literal_df(spark, list(zip(values)), "value binary")
    decoded = [text for (text,) in df.select(decode_utf8(F.col("value"))).collect()]
    assert decoded == ["é\U0001f600", "", None, None, None, None]


def collect_skeletons(spark, texts: list[str]) -> list[str]:
    df = create_literal_df(spark, list(zip(texts)), "text string")
    return [text for (text,) in df.select(to_json_skeleton(F.col("text"))).collect()]


def get_json_structure(text: str):
    """Return the keys, nesting and value types of a JSON string, or None if it is invalid."""

    def describe_types(value):
        if isinstance(value, dict):
            return {key: describe_types(member) for key, member in value.items()}
        if isinstance(value, list):
            return [
                element_type
                for element_type, _ in itertools.groupby(map(describe_types, value))
            ]
        return type(value), isinstance(value, int) and SMALLEST <= value <= LARGEST

    try:
        return describe_types(json.loads(text))
    except ValueError:
        return None


def assert_skeletons_preserve_structure(spark, texts: list[str]) -> None:
    for text, skeleton in zip(texts, collect_skeletons(spark, texts), strict=True):
        assert get_json_structure(skeleton) == get_json_structure(text), text


def test_replies_differing_only_in_values_share_a_skeleton(spark):
    assert len(set(collect_skeletons(spark, make_typical_replies(50)))) == 1


def test_skeleton_collapses_scalar_arrays_and_handles_spaced_separators(spark):
    values = [
        {"a b": i, "c": [i] * i, "d": [f"x{i}"] * i, "e": [i / 3, i]}
        for i in range(1, 50)
    ]
    texts = [json.dumps(value, separators=(" , ", " : ")) for value in values]
    assert len(set(collect_skeletons(spark, texts))) == 1
    assert_skeletons_preserve_structure(
        spark, [*texts, json.dumps({"long": [1, "x", None] * 50_000})]
    )


def test_parser_limits(spark):
    nested_array = "[" * 1100 + "]" * 1100
    members = [f'"z":{nested_array}', f'"z":{"9" * 1100}', f'"{"k" * 50_000}":0']
    within_limits = [f'{{"i":1,{member}}}' for member in members]
    over_limits = [
        f'{{"s":{nested_array}}}',
        f'{{"z":{"9" * 100_001}}}',
        f'{{"{"k" * 60_000}":0}}',
    ]
    schema = StructType.fromDDL("i bigint, s string")
    assert (
        parse_with_spark(spark, within_limits + over_limits, schema)
        == [{"i": 1, "s": None}] * 3 + [None] * 3
    )
    assert parse_with_spark(spark, ['{"s":1e2}'], schema) == [{"i": None, "s": "100.0"}]


def test_skeleton_preserves_keys_types_and_syntax_errors(spark):
    texts = [
        *(
            '{"a":[":","x"]}',
            '{"a":"b\\":1"}',
            '{"a\\":1":2}',
            '{"a":"x\\\\","b":":7"}',
        ),
        *(
            '{"a":1e5,"b":-0,"c":2.5E-3}',
            '{"a":01}',
            '{"a":1.}',
            '{"a":--1}',
            '{"a":1.2.3}',
        ),
        *('{"a":"\\x"}', '{"a":"\\u12"}', '{"a":"\t"}', '{"a":"b":1}', '{"a":"b"c":1}'),
        *(
            text
            for text in INVALID_PAYLOADS + EDGE_CASE_REPLIES
            if isinstance(text, str)
        ),
    ]
    assert_skeletons_preserve_structure(spark, texts)


_KEYS = st.sampled_from(["i", "d", "s", "b", "a", "o", "I", "z", "error"])
_SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.integers(-4000, 4000).map(lambda quarters: quarters / 4),
    st.text('12.e~"\\{}[],: \né', max_size=6),
)
_VALUES = st.recursive(
    _SCALARS,
    lambda children: st.lists(children, max_size=3) | st.dictionaries(_KEYS, children),
    max_leaves=6,
)
_OBJECT_TEXTS = st.lists(st.tuples(_KEYS, _VALUES), max_size=6).map(
    lambda members: "{" + ", ".join(f'"{k}": {json.dumps(v)}' for k, v in members) + "}"
)


@st.composite
def _corrupted_texts(draw) -> str:
    text = draw(_OBJECT_TEXTS)
    position = draw(st.integers(0, len(text)))
    return text[:position] + draw(st.sampled_from('"\\{}[],: ')) + text[position:]


@settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(_OBJECT_TEXTS | _corrupted_texts(), min_size=30, max_size=40))
def test_parser_and_skeleton_on_generated_json(spark, texts):
    assert_matches_python_parser(spark, texts, StructType.fromDDL(SMALL_SCHEMA))
    assert_skeletons_preserve_structure(spark, texts)
