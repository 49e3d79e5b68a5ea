"""Places and times that lie far outside what is usual among their peers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.medians import medians
from ..operators.star import star
from ..session import written
from ..sources.tables import Mart, load_mart

CONTEXTS = {"province": ["province"], "city": ["province", "city"], "year": ["year"], "month": ["year", "month"]}
MEASURES = ["events", "injured", "normalized_total_cost"]
_PARTS = ["province", "city", "year", "month"]


def context_totals(mart: Mart) -> DataFrame:
    """Events, injured and costs of Canadian events for each member of each context, as ``context``, its columns, ``measure`` and ``total``.

    Members with a null part and totals without any value are left out. The
    facts are added up once by place and month; all contexts come from those sums.
    """
    joined = star(
        mart,
        ["injured"],
        {"location": mart.location.filter("canada").select("location_key", "province", "city"), "costs": mart.costs.select("costs_key", "normalized_total_cost")},
        {"start": ["year", "month"]},
    ).withColumnsRenamed({"start_year": "year", "start_month": "month"})
    sums = [F.sum(c).alias(c) for c in MEASURES[1:]]
    finest = written(joined.groupBy(*_PARTS).agg(F.count(F.lit(1)).alias("events"), *sums), "context-totals")
    found = []
    for context, columns in CONTEXTS.items():
        totals = finest.dropna(subset=columns).groupBy(*columns).agg(F.sum("events").alias("events"), *sums)
        kinds = {f.name: f.dataType for f in finest.schema}
        parts = [F.col(c) if c in columns else F.lit(None).cast(kinds[c]).alias(c) for c in _PARTS]
        measures = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("total")) for m in MEASURES))
        found.append(totals.select(F.lit(context).alias("context"), *parts, F.inline(measures)))
    return reduce(DataFrame.unionAll, found).filter(F.col("total").isNotNull())


def context_outliers(totals: DataFrame, ratio: float = 9.0) -> DataFrame:
    """Members whose total exceeds the median of their peers by more than ``ratio`` spreads.

    The spread is the median distance from that median, so a few huge totals
    move neither. Where more than half of all totals are equal it is 0, and
    nothing is flagged.
    """
    peers = ["context", "measure"]
    centred = totals.join(medians(totals, peers, "total"), peers)
    distances = centred.select(*peers, F.abs(F.col("total") - F.col("median")).alias("distance"))
    judged = centred.join(medians(distances, peers, "distance", "spread"), peers)
    far = (F.col("spread") > 0) & (F.col("total") - F.col("median") > F.lit(ratio) * F.col("spread"))
    return judged.filter(far).select("context", *_PARTS, "measure", "total", "median", "spread")


def outliers_by_context(spark: SparkSession, root: str) -> DataFrame:
    return context_outliers(written(context_totals(load_mart(spark, root)), "member-totals"))


# Reference SQL (DuckDB dialect) over the warehouse tables, used by the tests.

_TOTALS = " UNION ALL ".join(
    f"SELECT '{context}' AS context, {', '.join(c if c in columns else f'NULL AS {c}' for c in _PARTS)}, '{measure}' AS measure, "
    f"CAST({'COUNT(*)' if measure == 'events' else f'SUM({measure})'} AS DOUBLE) AS total FROM joined "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in columns)} GROUP BY {', '.join(columns)}"
    for context, columns in CONTEXTS.items()
    for measure in MEASURES
)
OUTLIERS_BY_CONTEXT_SQL = f"""
WITH joined AS (
  SELECT l.province, l.city, d.year, d.month, f.injured, c.normalized_total_cost
  FROM fact_event f JOIN dim_location l ON f.location_key = l.location_key
  JOIN dim_costs c ON f.cost_key = c.costs_key JOIN dim_date d ON f.start_date_key = d.date_key
  WHERE l.canada
), totals AS (SELECT * FROM ({_TOTALS}) WHERE total IS NOT NULL),
centred AS (SELECT *, median(total) OVER (PARTITION BY context, measure) AS median FROM totals),
judged AS (SELECT *, median(abs(total - median)) OVER (PARTITION BY context, measure) AS spread FROM centred)
SELECT * FROM judged WHERE spread > 0 AND total - median > 9 * spread
"""
