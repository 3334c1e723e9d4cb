"""Strict JSON parsing and document IDs for raw messages."""

import re
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"
# Randomly generated to avoid collisions with message content.
_NUMBER_MARKER = uuid4().hex

_NUMBER_TOKEN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,}\]])"
_UP_TO_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_NUMBER_TOKEN})[0-9.eE+-]++)*+)({_NUMBER_TOKEN})'
# Matches fractions, exponents and negative zero. The parser preserves all other numbers as written.
_LOSSY_NUMBER_HINT = r"[:,\[]\s*+(?:-?[0-9]++[.eE]|-0)"

# Printable ASCII that needs no escaping. Java uses a lookup table for single characters but tests ranges one by one.
_PLAIN_TEXT = (
    "["
    + re.escape("".join(chr(code) for code in range(32, 127) if chr(code) not in '"\\'))
    + "]*"
)
_PLAIN_LITERAL = "(?:true|false|null|0|[1-9][0-9]{0,17})"


def message_text(value: Column) -> Column:
    """Decode message bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def document_id() -> Column:
    """Build a document ID from the message's topic, partition and offset, e.g. ``edge-access+3+17``."""
    return concat_ws("+", "topic", "msg_partition", "msg_offset")


def string_fields(field_names: Iterable[str]) -> str:
    """Build the DDL schema of a struct with a string field for each name."""
    return f"struct<{', '.join(f'`{name}`: string' for name in field_names)}>"


def json_object(text: Column, schema: str) -> Column:
    """Parse the text into a struct or map. Return null unless it is exactly one valid JSON object.

    ``from_json`` alone ignores trailing content and can't distinguish a malformed object from an empty one.
    The text is therefore wrapped in an array with a trailing sentinel, which must parse as the second element.
    """
    element_type = (
        f"{schema[:-1]}, _end: string>" if schema.startswith("struct") else schema
    )
    wrapped = concat(lit("["), text, lit(f',{{"_end":"{_NUMBER_MARKER}"}}]'))
    elements = from_json(wrapped, f"array<{element_type}>", _STANDARD_JSON)
    # Bind the array to a lambda variable so it is referenced twice but parsed only once.
    return transform(
        array(elements),
        lambda parsed: when(get(parsed, 1)["_end"] == _NUMBER_MARKER, parsed[0]),
    )[0]


def flat_parts(text: Column, field_names: Sequence[str]) -> Column:
    """Validate and split JSON text in one pass for :func:`flat_object`. Much cheaper than ``from_json``."""
    escaped_names = [re.escape(name) for name in field_names]
    field_patterns = [f'{name}": *("{_PLAIN_TEXT})"' for name in escaped_names]
    field_patterns += [
        f'{_PLAIN_TEXT}": *"{_PLAIN_TEXT}"',
        f'(?!(?:{"|".join(escaped_names)})"){_PLAIN_TEXT}": *{_PLAIN_LITERAL}',
    ]
    pattern = rf'\A\{{ *(?:"(?:{"|".join(field_patterns)})(?:, *(?=")| *(?=\}})))*+\}}[ \r\n]*\z'
    # Each group captures the last value of a duplicate key. The opening quote distinguishes empty from missing values.
    parts = [_NUMBER_MARKER, *(f"${i}" for i in range(1, len(field_names) + 1))]
    return split(regexp_replace(text, pattern, "\n".join(parts)), "\n", len(parts))


def flat_object(parts: Column, field_names: Sequence[str]) -> Column:
    """Build a struct of the requested fields from :func:`flat_parts` output, or null if the object isn't *flat*.

    A flat object is a single line of ASCII with no escapes or nesting and its fields in any order. Requested fields
    must be strings or missing; other fields may also be non-negative integers, booleans or null.
    """
    values = (get(parts, i) for i in range(1, len(field_names) + 1))
    fields = [
        when(value != "", substr(value, lit(2))).alias(name)
        for name, value in zip(field_names, values)
    ]
    return when(get(parts, 0) == _NUMBER_MARKER, struct(*fields))


def protect_numbers(text: Column) -> Column:
    """Rewrite JSON numbers as marker-prefixed strings to avoid the parser's lossy conversion to double.

    Malformed JSON stays malformed. A message without an unquoted fraction or exponent costs only one quick regex scan.
    """
    quoted = regexp_replace(text, _UP_TO_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    return when(text.rlike(_LOSSY_NUMBER_HINT), quoted).otherwise(text)


def restore_numbers(value: Column) -> Column:
    """Restore the original number literals in a field that was parsed after :func:`protect_numbers`."""
    return when(
        value.contains(_NUMBER_MARKER),
        regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]+)"?', "$1"),
    ).otherwise(value)


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string, including field names, with a type tag.

    The tag distinguishes ``"1"`` from ``1`` when both are parsed as strings. VARIANT would too, but it rejects
    valid objects with duplicate keys.
    """
    return regexp_replace(text, _STRING_TOKEN, f'"{_STRING_TAG}$1"')


def tagged_name(name: str) -> str:
    """Return the field name as it appears after :func:`tag_strings`."""
    return _STRING_TAG + name


def tagged_string(value: Column) -> Column:
    """Strip the tag from a value or field name. Return null if it was not a JSON string."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1)))


def tagged_integer(value: Column) -> Column:
    """Cast a tagged value to BIGINT. Return null if it was not a JSON integer."""
    return when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("bigint"))


def tagged_type(value: Column) -> Column:
    """Return the JSON type of a tagged value."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
