"""Comma-separated text sinks and sources for the mart and the mining table.

Writing keeps null and empty text apart: null is an empty field and an empty
string is written as ``""``; fields with commas, quotes or line breaks are
quoted with inner quotes doubled. Reading back uses the same conventions with
an explicit schema, so a round trip returns exactly the written rows.
Each table is its own folder of part files written in parallel; nothing is
coalesced to one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# On read, an unquoted empty field is null and a quoted "" the empty string;
# the null marker is a control character that exported text never holds.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header; booleans as true/false. A folder that
    exists already is left alone and raises, unless ``mode`` says otherwise."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back into ``schema``.

    Fields are read as text and cast by name, so ``true``/``false`` and exact
    decimals come back unchanged and an empty field is null while ``""`` is
    the empty string.
    """
    text = spark.read.options(**READ_OPTIONS).schema(_text_schema(schema)).csv(path)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def export_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table to ``out_dir/<name>``; returns the folders written."""
    folders = {}
    for name, df in tables.items():
        folder = os.path.join(out_dir, name)
        write_csv(df, folder)
        folders[name] = folder
    return folders


def read_quote_stripped(spark: SparkSession, path: str, columns: list[str], numeric: set[str]) -> DataFrame:
    """Load an exported feature folder the way the mining tool saw it: every
    double quote deleted from text, then empty text as missing; ``numeric``
    columns as double, ``event_key`` as long and the rest as text."""
    text = spark.read.options(**READ_OPTIONS).schema(
        T.StructType([T.StructField(c, T.StringType()) for c in columns])
    ).csv(path)

    def cleaned(c: str):
        stripped = F.replace(F.col(c), F.lit('"'), F.lit(""))
        return F.when(stripped != "", stripped)

    def typed(c: str):
        if c == "event_key":
            return cleaned(c).cast("long").alias(c)
        if c in numeric:
            return cleaned(c).cast("double").alias(c)
        return cleaned(c).alias(c)

    return text.select(*[typed(c) for c in columns])
