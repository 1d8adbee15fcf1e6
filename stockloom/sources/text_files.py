"""Lossless CSV, JSON and Parquet I/O for exchanging data with external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.sources.filesystem import SharedPath

# Spark's CSV defaults escape with backslashes, drop NUL characters, trim values and split records at quoted newlines.
_RFC_4180 = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {"csv": _RFC_4180, "json": {}, "parquet": {}}
READ_OPTIONS = {
    "csv": {
        **_RFC_4180,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

_NULL_SENTINEL = chr(0xFFFF)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a directory with an explicit schema, failing on malformed records or mismatched headers.

    Empty CSV fields are read as null, whether quoted or not.
    """
    if file_format not in READ_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}. Known formats: {', '.join(READ_OPTIONS)}."
        )
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"There is no folder {path}.")
    return spark.read.load(
        path, format=file_format, schema=schema, **READ_OPTIONS[file_format]
    )


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export, preserving the distinction between quoted empty strings and nulls."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS["csv"], nullValue=_NULL_SENTINEL)
        .csv(path)
    )
