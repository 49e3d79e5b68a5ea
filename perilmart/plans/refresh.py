"""The whole way from a register to one table of reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir
from ..sources.tables import Mart
from . import olap, staging

REPORTS: dict[str, Callable[[Mart], DataFrame]] = {
    "casualties_by_province_1996": olap.casualties_by_province,
    "deadliest_years": olap.deadliest_years,
    "bc_fatalities_by_type": olap.fatalities_by_type,
    "payments_by_type": olap.payments_by_type,
    "payments_by_province": olap.payments_by_province,
    "top_fire_cities": olap.top_fire_cities,
    "top_evacuated_cities": olap.top_evacuated_cities,
    "top_injured_cities": olap.top_injured_cities,
    "events_by_group": olap.events_by_group,
    "events_by_subgroup": olap.events_by_subgroup,
    "avg_cost_by_province": olap.avg_cost_by_province,
    "avg_cost_by_ontario_city": olap.avg_cost_by_city,
}


def report_table(mart: Mart) -> DataFrame:
    """All reports of a mart in one: ``report``, ``member`` (the first column as text), ``parent``, ``measure`` and ``value``."""
    parts = []
    for name, report in REPORTS.items():
        rows = report(mart)
        parents = [c for c in rows.columns[1:] if c == "disaster_group"]
        measures = [c for c in rows.columns[1:] if c not in parents]
        values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
        parent = F.col(parents[0]) if parents else F.lit(None).cast("string")
        parts.append(rows.select(F.lit(name).alias("report"), F.col(rows.columns[0]).cast("string").alias("member"), parent.alias("parent"), F.inline(values)))
    return reduce(DataFrame.unionAll, parts)


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load the register into a fresh mart, which passes both key audits, and report from that mart alone.

    The report table is written beside the mart's tables, so each load has its own.
    """
    load = staging.stage_mart_to(spark, root, job_dir(spark, "mart"))
    path = f"{load.out_dir}/reports"
    report_table(staging.written_mart(spark, load.out_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
