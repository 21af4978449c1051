"""Strict text parsing, case- and accent-insensitive matching, and padding."""

from __future__ import annotations

import unicodedata
import uuid
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from seatsweep.schema import COST, DATE, ID, INT, TEXT, TIME

# The required string format for each type. A plain cast would also accept "2024-7-3" or " 5".
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    INT: "-?[0-9]+",
    ID: "-?[0-9]+",
    COST: r"-?[0-9]+(\.[0-9]+)?",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER_FIELD = r"(?<=:)\s*+(-?[0-9][0-9.eE+-]*+)(?=\s*[,}])"


def parse_as(text: Column, dtype: DataType) -> Column:
    """Parse ``text`` as ``dtype``, returning null if it is malformed or out of range.

    Whitespace is not trimmed. Timestamps are parsed as UTC, and money is rounded to the cent.
    """
    if dtype == TEXT:
        return text
    cast_input = F.concat(text, F.lit("Z")) if dtype == TIME else text
    return F.when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[dtype]}\z"), cast_input.try_cast(dtype)
    )


def json_fields(text: Column) -> Column:
    """Parse ``text`` into a map of strings, returning null unless it is a single JSON object.

    Missing fields remain distinguishable from null fields. Spark parses unquoted numbers as
    doubles, which would turn 12345678.50 into 1.23456785E7, so the rare objects that contain them
    are parsed a second time with their numbers quoted.
    """
    quoted = F.regexp_replace(text, f"{_JSON_STRING}|{_JSON_NUMBER_FIELD}", '"$1$2"')
    with_exact_numbers = F.map_zip_with(
        _parse_single_json_object(text),
        _parse_single_json_object(quoted),
        lambda _, original, exact: F.when(
            original.rlike(r"\A[\[{]"), original
        ).otherwise(exact),
    )
    return F.when(text.rlike(_JSON_NUMBER_FIELD), with_exact_numbers).otherwise(
        _parse_single_json_object(text)
    )


def _parse_single_json_object(text: Column) -> Column:
    # from_json ignores content after the first value. Wrapping the input in an array that ends in
    # a sentinel forces a full parse. The sentinel is random so that the input cannot forge it and
    # close the array early.
    sentinel = uuid.uuid4().hex
    ends_with_brace = F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    wrapped = F.concat(
        F.lit("["), F.when(ends_with_brace, text), F.lit(f',{{"{sentinel}":null}}]')
    )
    objects = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def is_fully_parsed(parsed: Column) -> Column:
        return (F.size(parsed) == 2) & F.map_contains_key(F.get(parsed, 1), sentinel)

    return F.get(F.get(F.filter(F.array(objects), is_fully_parsed), 0), 0)


def loose_form(text: Column | str) -> Column:
    """Normalize ``text`` into a case- and accent-insensitive matching key.

    A collation is too broad: it would also equate distinct letters, such as "o" and "ø".
    """
    accented_chars, base_chars = _build_accent_mapping()
    unaccented = F.regexp_replace(
        F.translate(text, accented_chars, base_chars), r"\p{M}", ""
    )
    return F.upper(F.lower(unaccented))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return aligned strings of precomposed Unicode characters and their base characters."""
    base_by_char = {}
    for char in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000))):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def pad_right(column: str, width: int) -> Column:
    """Cast ``column`` to a string and right-pad it with spaces to ``width``, without truncating."""
    text = F.col(column).cast(TEXT)
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")
