"""Repairing a mart whose tables were loaded more than once.

A repeated load leaves copies of rows, which are harmless once only one stays,
and keys given anew to another member, after which nobody can tell what a fact
with that key meant. Such members go to a quarantine, and facts lose exactly the
keys that the foreign key audit complains of.
"""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import FOREIGN_KEYS, foreign_key_violations, primary_key_violations
from ..session import job_dir, written
from ..sources.tables import Mart, load_mart
from .staging import MART_FILES, side_by_side, written_mart


def split_members(dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row for each key that stands for one member, the distinct rows of all other keys).

    The first column is the key. Rows that share it are copies exactly if the
    least and the greatest of them are equal, so no row is compared with
    another and copies are folded before the shuffle. A null key stands for none.
    """
    key, rest = dim.columns[0], F.struct(*dim.columns[1:])
    ends = dim.groupBy(key).agg(F.min(rest).alias("low"), F.max(rest).alias("high"))
    sound = F.col(key).isNotNull() & F.col("low").eqNullSafe(F.col("high"))
    reused = ends.filter(~sound).select(F.col(key).alias("_key"))
    aside = dim.join(reused, F.col(key).eqNullSafe(F.col("_key")), "left_semi").distinct()
    return ends.filter(sound).select(key, "low.*"), aside


def without_lost_keys(fact: DataFrame, lost: DataFrame) -> DataFrame:
    """``fact`` with each key that ``lost`` (``key_column``, ``key_value``) lists made null.

    Few keys are lost, so facts meet only those and not whole dimensions.
    """
    columns = fact.columns
    for column in FOREIGN_KEYS:
        bad = lost.filter(F.col("key_column") == column).select(F.col("key_value").alias("_lost"))
        fact = fact.join(bad, F.col(column) == F.col("_lost"), "left")
        fact = fact.withColumn(column, F.when(F.col("_lost").isNull(), F.col(column))).drop("_lost")
    return fact.select(*columns)


def repair_mart_to(mart: Mart, out_dir: str) -> Mart:
    """Write the repaired mart under ``out_dir`` and return it as read back.

    Each dimension's quarantine is a table ``quarantine_<dimension>`` beside it.
    Raises if either key audit still finds anything.
    """
    path = lambda name: os.path.join(out_dir, name)
    names = {attr: name for attr, name in MART_FILES.items() if attr != "fact"}

    def repair(attr: str) -> None:
        sound, aside = split_members(getattr(mart, attr))
        sound.write.parquet(path(names[attr]))
        aside.write.parquet(path(f"quarantine_{names[attr]}"))

    side_by_side({attr: lambda attr=attr: repair(attr) for attr in names})
    spark = mart.fact.sparkSession
    dims = {attr: spark.read.schema(getattr(mart, attr).schema).parquet(path(name)) for attr, name in names.items()}
    repaired = replace(mart, **dims)
    facts = mart.fact.distinct()
    lost = written(foreign_key_violations(facts, repaired.dimensions()), "lost-keys")
    without_lost_keys(facts, lost).write.parquet(path(MART_FILES["fact"]))
    repaired = written_mart(spark, out_dir)
    faults = [primary_key_violations(repaired.dimensions()), foreign_key_violations(repaired.fact, repaired.dimensions())]
    if reduce(lambda n, audit: n + audit.limit(1).count(), faults, 0):
        raise RuntimeError("the repaired mart failed its key audits")
    return repaired


def repair_mart(spark: SparkSession, root: str) -> DataFrame:
    """Repair the mart of a warehouse folder into a new one; its facts."""
    return repair_mart_to(load_mart(spark, root), job_dir(spark, "repaired")).fact


# Reference SQL (DuckDB dialect) over the warehouse tables, used by the tests.

_DIMENSIONS = sorted(set(FOREIGN_KEYS.values()))
_SOUND = ", ".join(
    f"{table}_ok AS (SELECT {key} AS k FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING COUNT(*) = 1)"
    for table, key in _DIMENSIONS
)
_KEYS = ", ".join(
    f"CASE WHEN {column} IN (SELECT k FROM {table}_ok) THEN {column} END AS {column}" for column, (table, _) in FOREIGN_KEYS.items()
)
REPAIR_MART_SQL = (
    f"WITH {_SOUND} SELECT event_key, {_KEYS}, fatalities, injured, evacuated FROM (SELECT DISTINCT * FROM fact_event)"
)
