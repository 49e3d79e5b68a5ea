"""Integrity audits of a star: primary keys and foreign keys.

Both audits aggregate before they join: keys are counted per value with a
partial aggregate (hot keys collapse map-side), and only the distinct values
meet the dimension in an anti-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fact key column -> (dimension name, dimension key column).
FOREIGN_KEYS = {
    "start_date_key": ("dim_date", "date_key"),
    "end_date_key": ("dim_date", "date_key"),
    "location_key": ("dim_location", "location_key"),
    "disaster_key": ("dim_disaster", "disaster_key"),
    "summary_key": ("dim_summary", "summary_key"),
    "cost_key": ("dim_costs", "costs_key"),
    "pop_stats_key": ("dim_population", "pop_stats_key"),
    "weather_key": ("dim_weather", "weather_key"),
}


def primary_key_violations(dims: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, rows) for every null key or key held by more
    than one row; each table's first column is its key."""
    parts = []
    for name, dim in dims.items():
        key = dim.columns[0]
        counted = dim.groupBy(F.col(key).cast("long").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counted.filter(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
                F.lit(name).alias("table_name"), "key_value", "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(
    fact: DataFrame, dims: dict[str, DataFrame], foreign_keys: dict[str, tuple[str, str]] = FOREIGN_KEYS
) -> DataFrame:
    """(key_column, key_value, fact_rows) for every non-null fact key that is
    absent from its dimension; repeated fact rows counted."""
    parts = []
    for column, (dim_name, dim_key) in foreign_keys.items():
        used = (
            fact.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("fact_rows"))
        )
        members = dims[dim_name].select(F.col(dim_key).alias("key_value")).distinct()
        parts.append(
            used.join(members, "key_value", "left_anti").select(
                F.lit(column).alias("key_column"), "key_value", "fact_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)
