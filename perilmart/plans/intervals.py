"""Events as spans of time: episodes of overlapping events, and monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.places import alias_rules, parse_place_compat
from ..operators.spans import merge_overlapping, monthly_balance
from ..sources.tables import Mart, load_mart, province_aliases
from .register import read_clean_register


def episodes(clean: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Events of one type in one city whose dates overlap, directly or through others, as one episode.

    Rows without a type, a city or both dates, or that end before they start,
    belong to none.
    """
    place = parse_place_compat(F.col("place"), rules)
    placed = clean.select(
        place["province"].alias("province"), place["city"].alias("city"), "event_type", "start_date", "end_date", *S.MEASURE_COLUMNS
    )
    dated = placed.filter((F.col("city") != "") & F.col("event_type").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    return merge_overlapping(dated, ["province", "city", "event_type"], "start_date", "end_date", S.MEASURE_COLUMNS)


def monthly_snapshot(mart: Mart) -> DataFrame:
    """Events in progress, started and ended, by province and month.

    Starts and ends are counted by location key and month before the join with
    the locations, so a location with a tenth of all facts brings at most a row
    for each month there.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    role = lambda name: mart.date.select(F.col("date_key").alias(f"{name}_date_key"), month.alias(name))
    spans = (
        mart.fact.select("location_key", "start_date_key", "end_date_key")
        .join(role("start"), "start_date_key")
        .join(role("end"), "end_date_key")
        .filter(F.col("end") >= F.col("start"))
    )
    change = lambda at, started, ended: F.struct(F.col(at).alias("month"), F.lit(started).alias("started"), F.lit(ended).alias("ended"))
    changes = spans.select("location_key", F.inline(F.array(change("start", 1, 0), change("end", 0, 1))))
    totals = [F.sum(c).alias(c) for c in ("started", "ended")]
    by_location = changes.groupBy("location_key", "month").agg(*totals)
    by_province = by_location.join(mart.location.select("location_key", "province"), "location_key").groupBy("province", "month").agg(*totals)
    return monthly_balance(by_province, "province").select(
        "province",
        F.floor(F.col("month") / 12).cast("int").alias("year"),
        (F.pmod("month", F.lit(12)) + 1).cast("int").alias("month"),
        "in_progress", "started", "ended",
    )


# Jobs over a warehouse folder: (spark, folder) -> DataFrame.


def disaster_episodes(spark: SparkSession, root: str) -> DataFrame:
    return episodes(read_clean_register(spark, root), alias_rules(province_aliases(spark, root)))


def monthly_event_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return monthly_snapshot(load_mart(spark, root))


# Reference SQL (DuckDB dialect) over the warehouse tables, used by the tests: one row per event and month.

MONTHLY_EVENT_SNAPSHOT_SQL = """
WITH spans AS (
  SELECT l.province, s.year * 12 + s.month - 1 AS first, e.year * 12 + e.month - 1 AS last
  FROM fact_event f
  JOIN dim_location l ON f.location_key = l.location_key
  JOIN dim_date s ON f.start_date_key = s.date_key
  JOIN dim_date e ON f.end_date_key = e.date_key
  WHERE e.year * 12 + e.month >= s.year * 12 + s.month
)
SELECT province, CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, COUNT(*) AS in_progress,
       COUNT(*) FILTER (WHERE m = first) AS started, COUNT(*) FILTER (WHERE m = last) AS ended
FROM (SELECT province, first, last, unnest(range(first, last + 1)) AS m FROM spans)
GROUP BY ALL
"""
