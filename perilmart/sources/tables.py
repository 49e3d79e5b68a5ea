"""Scans of the warehouse folder: the event register, the alias rules and the mart.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``. Every scan names an explicit schema, so columns are
matched by name and a drifted file fails loudly instead of silently retyping.
Nothing is read eagerly: Catalyst prunes columns and pushes filters into each
scan of the queries built on top.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S

MART_TABLES = {
    "fact": ("fact_event", S.FACT),
    "date": ("dim_date", S.DIM_DATE),
    "location": ("dim_location", S.DIM_LOCATION),
    "disaster": ("dim_disaster", S.DIM_DISASTER),
    "summary": ("dim_summary", S.DIM_SUMMARY),
    "costs": ("dim_costs", S.DIM_COSTS),
    "population": ("dim_population", S.DIM_POPULATION),
    "weather": ("dim_weather", S.DIM_WEATHER),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def raw_register(spark: SparkSession, root: str) -> DataFrame:
    """The event register as delivered: text dates, every line kept."""
    return read_table(spark, root, "event_register", S.RAW_REGISTER)


def province_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "province_alias", S.PROVINCE_ALIAS)


@dataclass(frozen=True)
class Mart:
    """The star: one fact table and its seven dimensions, as lazy DataFrames."""

    fact: DataFrame
    date: DataFrame
    location: DataFrame
    disaster: DataFrame
    summary: DataFrame
    costs: DataFrame
    population: DataFrame
    weather: DataFrame

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.date,
            "dim_location": self.location,
            "dim_disaster": self.disaster,
            "dim_summary": self.summary,
            "dim_costs": self.costs,
            "dim_population": self.population,
            "dim_weather": self.weather,
        }

    def tables(self) -> dict[str, DataFrame]:
        return {"fact_event": self.fact, **self.dimensions()}


def load_mart(spark: SparkSession, root: str, names: dict[str, str] | None = None) -> Mart:
    """Lazily scan the eight mart tables of a warehouse folder.

    ``names`` overrides the file name of any table, e.g. ``{"fact": "fact_table"}``
    for a mart this library staged itself.
    """
    names = names or {}
    frames = {
        attr: read_table(spark, root, names.get(attr, file_name), schema)
        for attr, (file_name, schema) in MART_TABLES.items()
    }
    return Mart(**frames)
