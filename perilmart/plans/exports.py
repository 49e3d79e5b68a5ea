"""Export jobs: the mart as CSV folders, and the mining table as one CSV
folder read back the way the mining tool loaded it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..mining.features import feature_table
from ..session import job_dir
from ..sources.csv_io import READ_OPTIONS, export_tables, read_csv, read_quote_stripped, write_csv
from ..sources.tables import MART_TABLES, load_mart


def export_mart(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the eight mart tables of ``root`` under ``out_dir`` and report the
    rows read back from each folder."""
    mart = load_mart(spark, root)
    folders = export_tables(mart.tables(), out_dir)
    schemas = {file_name: schema for file_name, schema in MART_TABLES.values()}
    counts = [(name, read_csv(spark, folder, schemas[name]).count()) for name, folder in folders.items()]
    return spark.createDataFrame(counts, "table_name string, rows long")


def export_features(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the feature table to ``out_dir`` (replacing it) and report the
    rows read back."""
    write_csv(feature_table(load_mart(spark, root)), out_dir)
    written = spark.read.options(**READ_OPTIONS).csv(out_dir).count()
    return spark.createDataFrame([(written,)], "rows long")


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    columns = feature_table_columns()
    return read_quote_stripped(spark, folder, columns, set(S.NUMERIC_FEATURES))


def feature_table_columns() -> list[str]:
    return [
        "event_key", *S.MEASURE_COLUMNS, *S.COST_COLUMNS,
        *[f"start_{c}" for c in ("day", "week", "month", "year", "weekend", "season_canada")],
        *[f"end_{c}" for c in ("day", "week", "month", "year", "weekend", "season_canada")],
        "disaster_type", "disaster_subgroup", "disaster_group", "disaster_category",
        "magnitude", "utility_people_affected", "city", "province", "country", "canada", "summary",
    ]


# Jobs over a warehouse folder: (spark, folder) -> DataFrame.


def export_mart_csv(spark: SparkSession, root: str) -> DataFrame:
    return export_mart(spark, root, job_dir(spark, "mart-csv"))


def export_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    return export_features(spark, root, os.path.join(job_dir(spark, "features"), "feature_table"))


def read_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    folder = os.path.join(job_dir(spark, "features"), "feature_table")
    export_features(spark, root, folder)
    return read_features(spark, folder)
