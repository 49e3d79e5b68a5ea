"""Approximate reports with stated error bounds, built on Spark's sketches.

* Distinct cities per province: HyperLogLog++ (``approx_count_distinct``)
  with 1% relative standard deviation, over the distinct location keys the
  fact uses (the fact collapses to its key set before meeting the dimension).
* Cost quantiles per disaster type: the Greenwald-Khanna sketch behind
  ``percentile_approx`` with accuracy 10 000 (rank error 0.01% of n), which
  returns values of the group.
* Heavy-hitter places: the frequent-items sketch proposes every place above
  0.9% of rows in one pass; a second pass counts only those candidates
  exactly, so no per-place shuffle of the whole register is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import Mart, load_mart, raw_register
from .register import quarantine_reason


def distinct_cities_by_province(mart: Mart, rsd: float = 0.01) -> DataFrame:
    used = mart.fact.select("location_key").filter(F.col("location_key").isNotNull()).distinct()
    joined = used.join(mart.location.select("location_key", "province", "city"), "location_key", "inner")
    return joined.groupBy("province").agg(F.approx_count_distinct("city", rsd).cast("double").alias("cities"))


def cost_quantiles_by_type(mart: Mart, accuracy: int = 10_000) -> DataFrame:
    disaster = mart.disaster.select("disaster_key", "disaster_type")
    costs = mart.costs.select(F.col("costs_key").alias("cost_key"), "normalized_total_cost")
    joined = (
        mart.fact.select("disaster_key", "cost_key")
        .join(disaster, "disaster_key", "inner")
        .join(costs, "cost_key", "inner")
        .filter(F.col("normalized_total_cost").isNotNull())
    )
    q = F.percentile_approx("normalized_total_cost", [0.5, 0.9], accuracy)
    return (
        joined.groupBy("disaster_type")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
        .select(
            "disaster_type",
            "events",
            F.col("_q")[0].cast("decimal(18,2)").alias("median"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        )
    )


def heavy_hitter_places(raw: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Places holding at least ``share`` of clean rows with a place, with counts."""
    places = raw.filter(quarantine_reason(raw).isNull() & F.col("place").isNotNull()).select("place")
    support = max(share - slack, 1e-6)
    found = places.stat.freqItems(["place"], support).first()
    candidates = list(found[0]) if found and found[0] else []
    bucket = F.when(F.col("place").isin(candidates), F.col("place")) if candidates else F.lit(None).cast("string")
    counts = places.select(bucket.alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("rows"))
    # One row per candidate plus one for all other places: a tiny window.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("_n", total).filter(
        F.col("place").isNotNull() & (F.col("rows") >= F.lit(share) * F.col("_n"))
    ).select("place", "rows")


def approx_distinct_cities_by_province(spark: SparkSession, root: str) -> DataFrame:
    return distinct_cities_by_province(load_mart(spark, root))


def approx_cost_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return cost_quantiles_by_type(load_mart(spark, root))


def approx_top_places(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_places(raw_register(spark, root))
