"""Column expressions for post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    to_json,
    try_validate_utf8,
    unhex,
    when,
)

# In Java regexes, \w matches an ASCII letter, digit or underscore.
_HANDLE_PATTERN = r"@(?<!\w@)(\w+)"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def handles(text: Column) -> Column:
    """Extract usernames from `@handles`, ignoring email addresses. Return null if the text has no '@'."""
    return when(text.contains("@"), regexp_extract_all(text, lit(_HANDLE_PATTERN), 1))


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(raw_bytes.cast("string"))


def repair_encoding(text: Column) -> Column:
    """Fix one round of mojibake caused by decoding UTF-8 as Latin-1. Other text is left unchanged."""
    maybe_mojibake = (octet_length(text) > length(text)) & text.rlike(
        r"^[\x00-\xFF]*+\z"
    )
    return coalesce(when(maybe_mojibake, decode_utf8(encode(text, "ISO-8859-1"))), text)


def comma_list(values: Column) -> Column:
    """Join the sorted, distinct, non-null elements of an array with commas."""
    return array_join(sort_array(array_distinct(values)), ",")


def digest(*columns: str) -> Column:
    """Hash columns with SHA-256 to get a compact, collision-resistant join key for long texts."""
    return unhex(sha2(to_json(struct(*columns)), 256))
