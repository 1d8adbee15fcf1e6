"""Strict parsers for a single JSON or CSV record stored in a string column.

Spark's built-in parsers are too permissive to decide what to quarantine: ``from_csv`` pads short records and accepts
unclosed quotes, and ``from_json`` ignores trailing data and rewrites 19.90 as 19.9. Both parsers here return an
array of the raw field values, or null for a malformed record.
"""

import json
import re
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    nullif,
    pandas_udf,
    regexp_extract_all,
    replace,
    substr,
    substring,
    transform,
    when,
)

# Pickle the UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEXT_CSV_FIELD = r'\G,("(?:[^"]++|"")*+"|[^",\r\n]*+)'
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_PLAIN_JSON = (
    rf'\A\{{(?:"\w++": ?(?:{_JSON_STRING}|null|[1-9]\d{{0,17}})(?:, ?(?=")|\}}\z))++\z'
)
_JSON_SEPARATORS = re.compile(r"[\s,:]*")


def parse_csv_record(record: Column, num_fields: int) -> Column:
    """Parse an RFC 4180 record with exactly ``num_fields`` fields. Empty fields, quoted or not, become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    # Matching stops at the first syntax error, so a record is valid if at most a line break remains unmatched.
    fields = regexp_extract_all(concat(lit(","), record), lit(_NEXT_CSV_FIELD), 1)
    remainder = substr(record, length(array_join(fields, ",")) + 1)
    return when(
        (array_size(fields) == num_fields) & remainder.isin("", "\n", "\r\n"),
        transform(fields, unquote),
    )


def parse_json_record(record: Column, field_names: Sequence[str]) -> Column:
    """Extract ``field_names`` from a JSON object. Missing and null fields become null, and extra fields are ignored.

    Flat objects of strings, nulls and integers are parsed in the JVM. Only the remaining records, which
    ``from_json`` could reformat or validate incorrectly, fall back to Python's strict decoder.
    """

    @pandas_udf("array<string>")
    def parse_json_udf(records: pd.Series) -> pd.Series:
        decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=_reject_json_constant
        )
        return records.map(
            lambda text: _parse_json_object(text, field_names, decoder) or [],
            na_action="ignore",
        )

    def struct_to_array(struct: Column) -> Column:
        return array(*[struct[name] for name in field_names])

    parsed = from_json(record, ", ".join(f"`{name}` string" for name in field_names))
    jvm_values = when(record.isNotNull(), transform(array(parsed), struct_to_array)[0])
    values = coalesce(
        parse_json_udf(when(~record.rlike(_PLAIN_JSON), record)), jvm_values
    )
    return nullif(values, array().cast("array<string>"))


def _parse_json_object(
    record: str, field_names: Sequence[str], decoder: json.JSONDecoder
) -> list[str | None] | None:
    try:
        fields = decoder.decode(record)
    except (ValueError, RecursionError):
        return None
    if not isinstance(fields, dict):
        return None
    if not all(isinstance(fields.get(name), str | None) for name in field_names):
        fields = _extract_raw_fields(record, decoder)
    # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
    return [
        value and value.encode(errors="replace").decode()
        for value in map(fields.get, field_names)
    ]


def _extract_raw_fields(
    record: str, decoder: json.JSONDecoder
) -> dict[str, str | None]:
    """Extract the fields of a valid JSON object, keeping nested and boolean values as raw JSON text."""
    fields = {}
    pos = record.index("{") + 1
    while record[pos := _JSON_SEPARATORS.match(record, pos).end()] != "}":
        name, pos = decoder.raw_decode(record, pos)
        start = _JSON_SEPARATORS.match(record, pos).end()
        value, pos = decoder.raw_decode(record, start)
        fields[name] = value if isinstance(value, str | None) else record[start:pos]
    return fields


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")
