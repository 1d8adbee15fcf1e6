"""Parsers for the description and image URL lists that the scraper serialised as Python literals.

Nearly all values are simple: printable strings with no escapes and standard ``repr`` spacing. These are detected
by regex and parsed in the JVM by Spark's JSON parser, which accepts single quotes. The rest fall back to a
pandas UDF that calls ``ast.literal_eval``; the UDF receives null for rows on the fast path.
"""

import ast
import json
import sys
import warnings

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    get,
    lit,
    map_contains_key,
    pandas_udf,
    struct,
    when,
)

# Pickle the UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRINTABLE = r"\x20\x21\x23-\x26\x28-\x5b\x5d-\x7e\xa1-\xac\xae-\x{24f}"
_STRING = rf"""(?:'[{_PRINTABLE}"]*+'|"[{_PRINTABLE}]*+'[{_PRINTABLE}']*+")"""
_SECTION = rf"\{{{_STRING}: {_STRING}\}}"
_PLAIN_STRINGS = rf"\A\[(?:{_STRING}(?:, {_STRING})*+)?\]\z"
_PLAIN_SECTIONS = rf"\A\[(?:{_SECTION}(?:, {_SECTION})*+)?\]\z"


def parse_description(text: Column) -> Column:
    """Parse a description into a struct of its ``sections`` and its ``clean`` text (the Python ``repr``).

    ``sections`` has one map per dict in the list, with non-string values set to null. Non-list input
    has no sections, and ``clean`` is ``[]`` for null or malformed input.
    """
    fallback = pandas_udf(_parse_descriptions, "clean string, json string")(
        _null_if_matches(_PLAIN_SECTIONS, text)
    )
    return struct(
        coalesce(fallback["clean"], text, lit("[]")).alias("clean"),
        _from_json(fallback["json"], text, "array<map<string,string>>").alias(
            "sections"
        ),
    )


def parse_string_list(text: Column) -> Column:
    """Parse a list literal into an array, with non-string entries set to null. Non-list input yields an empty array."""
    fallback_json = pandas_udf(_parse_string_lists, "string")(
        _null_if_matches(_PLAIN_STRINGS, text)
    )
    return _from_json(fallback_json, text, "array<string>")


def get_section_value(sections: Column, key: str) -> Column:
    """Return the value from the first section containing ``key``, even if it is null and a later one is not."""
    return get(F.filter(sections, lambda section: map_contains_key(section, key)), 0)[
        key
    ]


def _null_if_matches(pattern: str, text: Column) -> Column:
    return when(~text.rlike(pattern), text)


def _from_json(fallback_json: Column, raw_text: Column, schema: str) -> Column:
    return from_json(coalesce(fallback_json, raw_text, lit("[]")), schema)


def _parse_descriptions(texts: pd.Series) -> pd.DataFrame:
    def parse(text: str) -> tuple[str, str]:
        entries, literal_repr = _parse_literal(text)
        sections = [
            {
                key: _text_or_none(value)
                for key, value in entry.items()
                if isinstance(key, str)
            }
            for entry in entries
            if isinstance(entry, dict)
        ]
        return literal_repr, json.dumps(sections)

    non_null = texts.dropna()
    results = pd.DataFrame(
        map(parse, non_null),
        index=non_null.index,
        columns=["clean", "json"],
        dtype=object,
    )
    return results.reindex(texts.index)


def _parse_string_lists(texts: pd.Series) -> pd.Series:
    def parse(text: str) -> str:
        entries, _ = _parse_literal(text)
        return json.dumps([_text_or_none(entry) for entry in entries])

    return texts.map(parse, na_action="ignore")


def _parse_literal(text: str) -> tuple[list, str]:
    """Parse a literal without executing code. Return its entries (empty unless it is a list) and its ``repr``."""
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            value = ast.literal_eval(text)
        return (value if isinstance(value, list) else []), repr(value)
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return [], "[]"


def _text_or_none(value: object) -> str | None:
    return value if isinstance(value, str) else None
