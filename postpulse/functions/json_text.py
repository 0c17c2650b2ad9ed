"""Strict JSON parsing built on `from_json`.

By default `from_json` is lenient (it accepts single quotes, trailing text and partially parsed objects)
and reformats nested values. These expressions correct for that without leaving the JVM.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from postpulse.schemas import STRING, extend_schema, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}
# Randomized so that input text cannot spoof the envelope it is parsed in.
_SENTINEL = f"_{uuid.uuid4().hex}"

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_UP_TO_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_VALUE_END = r"(?=\s*[,\]}])"
_PRINTED_DOUBLE = r'^(?:-?\d++\.|0\z|"-?Infinity)'
_MAX_DOUBLE_LENGTH = 24
# U+FDD0 is a Unicode noncharacter, reserved for internal use.
_NUMBER_MARKER = "\ufdd0number:"
_ESCAPED_SURROGATE_PAIR = r"\\uD[89AB]..\\uD[C-F].."


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def parse_strict(
    text: Column, schema: StructType | StringType, *, raw_controls: bool = False
) -> Column:
    """Parse `text` as exactly one JSON value matching `schema`, or return null.

    The text is parsed as the first element of an array, followed by a sentinel. The sentinel is the second
    element only if there is no trailing content. `raw_controls` allows unescaped control characters in strings.
    """
    is_struct = isinstance(schema, StructType)
    sentinel_json = (
        f'{{"{_SENTINEL}":"{_SENTINEL}"}}' if is_struct else f'"{_SENTINEL}"'
    )
    envelope = build_schema(
        "_fault",
        **{
            _SENTINEL: ArrayType(
                extend_schema(schema, _SENTINEL) if is_struct else schema
            )
        },
    )
    wrapped_text = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    options = {
        **_STRICT_JSON_OPTIONS,
        "allowUnquotedControlChars": str(raw_controls).lower(),
    }

    def unwrap_value(parsed: Column) -> Column:
        value = get(parsed[_SENTINEL], 0)
        trailer = get(parsed[_SENTINEL], 1)
        has_sentinel = (trailer[_SENTINEL] if is_struct else trailer) == _SENTINEL
        return when(
            parsed["_fault"].isNull() & has_sentinel,
            value.dropFields(_SENTINEL) if is_struct else value,
        )

    return bind(from_json(wrapped_text, envelope, options), unwrap_value)


def is_object(text: Column, *, raw_controls: bool = False) -> Column:
    """Return whether `text` is exactly one JSON object. The result is never null."""
    return parse_strict(
        text, build_schema("_any"), raw_controls=raw_controls
    ).isNotNull()


def parse_items(items: Column, schema: StructType) -> Column:
    """Parse each JSON string in an array using `schema`. Non-object items become null."""
    return transform(
        items, lambda item: when(item.startswith("{"), from_json(item, schema))
    )


def array_items(text: Column) -> Column:
    """Return the elements of a JSON array as strings, or null if `text` is not an array."""
    return when(text.startswith("["), from_json(text, ArrayType(STRING)))


def number_at(text: Column, path: str) -> Column:
    """Extract the JSON number at `path`. Return null for other values, including numeric strings."""
    return to_json(try_variant_get(try_parse_json(text), path, "variant")).try_cast(
        "double"
    )


def embed_json(text: Column) -> Column:
    """Return a variant that `to_json` writes as nested JSON if `text` is an object or array, else as a string."""
    nested = when(text.startswith("{") | text.startswith("["), try_parse_json(text))
    return coalesce(nested, text.cast("variant"))


def maybe_reformatted(value: Column, *, nested: bool) -> Column:
    """Cheaply check whether `from_json` may have reformatted a value it parsed as a string.

    It writes 0.0005 as 5.0E-4 and 1.50 as 1.5, and escapes emoji inside arrays and objects.
    """
    is_container = value.startswith("{") | value.startswith("[")
    if nested:
        return ~is_container | value.contains(".") | value.contains("\\uD")
    return is_container | (
        (octet_length(value) <= _MAX_DOUBLE_LENGTH) & value.rlike(_PRINTED_DOUBLE)
    )


def protect_numbers(text: Column) -> Column:
    """Wrap JSON numbers in marked strings to preserve their formatting. Reversed by `restore_numbers`."""
    return regexp_replace(
        text, f"{_UP_TO_NEXT_NUMBER}({_NUMBER}){_VALUE_END}", f'$1"{_NUMBER_MARKER}$2"'
    )


def restore_numbers(value: Column) -> Column:
    """Restore the original number literals in a value parsed from `protect_numbers` output."""
    restored = regexp_replace(value, f'"?{_NUMBER_MARKER}({_NUMBER})"?', "$1")
    return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def literal_emoji(json: Column) -> Column:
    """Unescape the surrogate pairs that `from_json` writes for characters above U+FFFF."""

    def unescape(token: Column) -> Column:
        character = get_json_object(concat(lit('["'), token, lit('"]')), "$[0]")
        return when(token.startswith("\\uD"), character).otherwise(token)

    tokens = regexp_extract_all(
        json, lit(rf"(?s){_ESCAPED_SURROGATE_PAIR}|\\.?|[^\\]+"), 0
    )
    return when(
        json.contains("\\uD"), array_join(transform(tokens, unescape), "")
    ).otherwise(json)


def text_at(json: Column, path: str) -> Column:
    """Extract the value at `path` as a string, preserving the original number formatting."""

    def restore_formatting(value: Column) -> Column:
        reparsed = bind(get_json_object(protect_numbers(json), path), restore_numbers)
        return when(
            maybe_reformatted(value, nested=False), bind(reparsed, literal_emoji)
        ).otherwise(value)

    return bind(get_json_object(json, path), restore_formatting)


def normalized_object(text: Column) -> Column:
    """Minify a JSON object, escaping control characters and keeping other text literal. Null for non-objects."""
    minified = parse_strict(protect_numbers(text), STRING, raw_controls=True)
    return when(
        text.rlike(r"^\s*\{"), bind(bind(minified, restore_numbers), literal_emoji)
    )


def json_object(*columns: Column | str) -> Column:
    """Serialize columns as a compact JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true", "timeZone": "UTC"})
