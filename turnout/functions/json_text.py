"""Strict JSON parsing.

``from_json`` alone is too permissive for untrusted input: it ignores trailing content after the
first value, does not distinguish malformed JSON from a type mismatch, and keeps the earlier value
when the last occurrence of a duplicate key has the wrong type. This module handles those cases.

Some limits of Spark's parser still apply. Input is treated as malformed if a key exceeds 50,000
characters, a number exceeds 100,000 characters, or nesting exceeds 1,000 levels in a string field
or alongside a type mismatch. A number with a fraction or exponent that is read into a string field
becomes the string representation of the nearest double.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    # Parsing time is quadratic in the length of a number.
    "maxNumLen": "100000",
    "columnNameOfCorruptRecord": "error",
}

# The input is wrapped in an array and followed by this sentinel. If the sentinel is parsed as the
# second element, the input was exactly one value. It is random so that producers cannot forge it.
_END_SENTINEL = f"end_{secrets.token_hex(6)}"

# "2" and 2 are identical when parsed as strings, so prefix JSON strings with a tag to distinguish them.
_TAG = "~"
_STRING_BODY = r'([^"\\]*+(?:\\.[^"\\]*+)*+)'

_WHITESPACE = r"[\x20\t\r\n]*+"
_COMMA_SEPARATOR = rf"{_WHITESPACE} , {_WHITESPACE}"
_VALID_STRING_BODY = r"""
    [^"\\\x00-\x1f]*+ (?: \\ (?: ["\\/bfnrt] | u\p{XDigit}{4} ) [^"\\\x00-\x1f]*+ )*+
"""
# Limit the integer part to 18 digits so that it fits safely in 64 bits.
_INTEGER_PART = r"-?+ (?: 0 | [1-9]\d{0,17}+ )"
_INTEGER = rf"{_INTEGER_PART} (?! [-+.\deE] )"
_FRACTION = r"\d++ (?: [eE][-+]?+\d++ )?+ (?! [-+.\deE] )"
# Each match is anchored to the end of the previous one, so it never starts inside a string.
_PLAIN_VALUE = rf"""(?x)
    \G ( (?: [^"\d-]++                                   # Pass over punctuation,
           | " {_VALID_STRING_BODY} " (?= {_WHITESPACE} : )          # keys
           | (?! {_INTEGER} | {_INTEGER_PART} \. {_FRACTION} ) [-\d] [-+.\deE]*+  # and other numbers.
         )*+ )
    (?: (?<= \[ )                                        # An array's first values of one kind,
        (?: (") {_VALID_STRING_BODY} " (?: {_COMMA_SEPARATOR} " {_VALID_STRING_BODY} " )*+
          | {_INTEGER} (?: {_COMMA_SEPARATOR} {_INTEGER} )*+
          | {_INTEGER_PART} (\.) {_FRACTION} (?: {_COMMA_SEPARATOR} {_INTEGER_PART} \. {_FRACTION} )*+ )
      | (") {_VALID_STRING_BODY} " | {_INTEGER} | {_INTEGER_PART} (\.) {_FRACTION}  # or a single value.
    )
"""
_VALUE_REPLACEMENT = (
    r"$1$2$4\1$3$5\1$2$4"  # The skipped prefix, followed by "11", 11 or 1.1.
)


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(value.cast("string"))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Never returns null."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    trailing_elements = F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_elements.eqNullSafe(F.array(F.lit(_END_SENTINEL)))


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse text into a struct, returning null unless it is exactly one JSON object.

    Keys are case-sensitive, and duplicate keys resolve to the last value. A type mismatch sets only
    the affected field to null. String fields are the exception: they accept values of any other
    type as JSON text.

    Input that matches the schema is parsed once. Other input falls back to slower per-field parsing.
    """
    element_schema = StructType([*schema, StructField(_END_SENTINEL, BooleanType())])
    envelope_schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(element_schema))
        .add("error", StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    tagged = F.regexp_replace(
        F.btrim(text, F.lit(" \t\r\n")), f'"{_STRING_BODY}"', f'"{_TAG}$1"'
    )

    def extract_or_reparse(parsed: Column) -> Column:
        record = F.get(parsed[_END_SENTINEL], 0)
        sentinel = F.get(parsed[_END_SENTINEL], 1)
        matches_schema = (
            parsed["error"].isNull() & sentinel[_END_SENTINEL] & record.isNotNull()
        )
        fields = F.struct(*(record[name].alias(name) for name in schema.names))
        return F.when(matches_schema, fields).when(
            is_json(text), _cast_tagged_value(tagged, schema)
        )

    return _let(
        F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), extract_or_reparse
    )


def to_json_skeleton(text: Column) -> Column:
    """Replace plain string and number values in JSON text with placeholders of the same type.

    Keys, nesting, types and syntax errors are preserved, so equal skeletons imply equal schemas.
    """
    return F.regexp_replace(text, _PLAIN_VALUE, _VALUE_REPLACEMENT)


def _let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of how often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def _cast_tagged_value(tagged: Column, data_type: DataType) -> Column:
    """Cast a tagged value to ``data_type``, returning null on a type mismatch."""
    if isinstance(data_type, StructType):
        return F.when(tagged.startswith("{"), _cast_struct_fields(tagged, data_type))
    if isinstance(data_type, ArrayType):
        elements = F.when(
            tagged.startswith("["),
            F.from_json(tagged, "array<string>", _STRICT_JSON_OPTIONS),
        )
        return F.transform(
            elements, lambda element: _cast_tagged_value(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        untagged = F.substr(tagged, F.lit(len(_TAG) + 1))
        json_text = F.regexp_replace(tagged, f'"{_TAG}{_STRING_BODY}"', '"$1"')
        return F.when(tagged.startswith(_TAG), untagged).otherwise(json_text)
    if isinstance(data_type, BooleanType):
        return F.when(tagged.isin("true", "false"), tagged == "true")
    return tagged.try_cast(data_type.simpleString())


def _cast_struct_fields(tagged: Column, schema: StructType) -> Column:
    if not schema.fields:
        return F.struct()
    string_schema = StructType(
        [StructField(_TAG + name, StringType()) for name in schema.names]
    )

    def cast_fields(parsed: Column) -> Column:
        return F.struct(
            *(
                _cast_tagged_value(parsed[_TAG + f.name], f.dataType).alias(f.name)
                for f in schema
            )
        )

    return _let(F.from_json(tagged, string_schema, _STRICT_JSON_OPTIONS), cast_fields)
