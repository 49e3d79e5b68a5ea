"""The twelve OLAP reports over the star: roll-up, slice and dice, top-N and
drill-down.

Each report takes a :class:`Mart` and parameters with the published defaults,
and returns a lazy DataFrame. Dimension filters are applied to the dimension
before it is joined, so they reach the Parquet scan; only the fact columns a
report needs are read. Descending sorts of the original reports place a null total
first, which is kept here (``desc_nulls_first``) because under a limit it
changes which rows come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.star import decimal_mean, star, top_n
from ..sources.tables import Mart, load_mart


def casualties_by_province(mart: Mart, year: int = 1996) -> DataFrame:
    """Injuries and fatalities of Canadian events that start and end in ``year``."""
    location = mart.location.filter(F.col("canada")).select("location_key", "province")
    joined = star(
        mart,
        ["injured", "fatalities"],
        dims={"location": location},
        dates={"start": ["year"], "end": ["year"]},
    ).filter((F.col("start_year") == year) & (F.col("end_year") == year))
    return joined.groupBy("province").agg(
        F.sum("injured").alias("injured"), F.sum("fatalities").alias("fatalities")
    )


def deadliest_years(mart: Mart, n: int = 10) -> DataFrame:
    """Top years by deaths among events starting and ending in the same year.

    A year whose fatalities are all null has a null total and ranks first.
    """
    joined = star(mart, ["fatalities"], dates={"start": ["year"], "end": ["year"]}).filter(
        F.col("start_year") == F.col("end_year")
    )
    totals = joined.groupBy(F.col("start_year").alias("year")).agg(F.sum("fatalities").alias("deaths"))
    return top_n(totals, [F.desc_nulls_first("deaths"), F.asc("year")], n)


def fatalities_by_type(mart: Mart, province: str = "BC", lo: int = 2000, hi: int = 2010) -> DataFrame:
    """Fatalities per disaster type of Canadian events in ``province`` that lie
    inside the years ``lo`` to ``hi`` (containment, not overlap)."""
    location = mart.location.filter(F.col("canada") & (F.col("province") == province)).select("location_key")
    disaster = mart.disaster.select("disaster_key", "disaster_type")
    joined = star(
        mart,
        ["fatalities"],
        dims={"location": location, "disaster": disaster},
        dates={"start": ["year"], "end": ["year"]},
    ).filter((F.col("start_year") >= lo) & (F.col("end_year") <= hi))
    return joined.groupBy("disaster_type").agg(F.sum("fatalities").alias("fatalities"))


def _payments(mart: Mart, by: str, dim_name: str, lo: int, hi: int) -> DataFrame:
    dim = getattr(mart, dim_name).select(f"{dim_name}_key", by)
    costs = mart.costs.select(
        "costs_key", "federal_payments", "provincial_payments", "insurance_payments", "normalized_total_cost"
    )
    joined = star(
        mart,
        dims={dim_name: dim, "costs": costs},
        dates={"start": ["year"], "end": ["year"]},
    ).filter((F.col("start_year") >= lo) & (F.col("end_year") <= hi))
    sums = joined.groupBy(by).agg(
        F.sum("federal_payments").alias("federal_payments"),
        F.sum("provincial_payments").alias("provincial_payments"),
        F.sum("insurance_payments").alias("insurance_payments"),
        F.sum("normalized_total_cost").alias("total_normalized_cost"),
    )
    return sums.orderBy(F.desc_nulls_first("total_normalized_cost"), F.asc_nulls_last(by))


def payments_by_type(mart: Mart, lo: int = 2006, hi: int = 2016) -> DataFrame:
    """Federal, provincial and insurance payments against normalised cost per
    disaster type, for events inside ``lo``..``hi``; largest cost first."""
    return _payments(mart, "disaster_type", "disaster", lo, hi)


def payments_by_province(mart: Mart, lo: int = 2006, hi: int = 2016) -> DataFrame:
    """As :func:`payments_by_type`, per province; no country filter."""
    return _payments(mart, "province", "location", lo, hi)


def _city_ranking(totals: DataFrame, measure: str, n: int) -> DataFrame:
    return top_n(totals, [F.desc_nulls_first(measure), F.asc_nulls_last("city")], n)


def top_fire_cities(mart: Mart, n: int = 10, pattern: str = "Fire", column: str = "disaster_subgroup") -> DataFrame:
    """Canadian cities by events whose ``column`` contains ``pattern``
    (case-sensitive). Same-named cities of different provinces are one group."""
    location = mart.location.filter(F.col("canada")).select("location_key", "city")
    disaster = mart.disaster.filter(F.col(column).contains(pattern)).select("disaster_key")
    joined = star(mart, dims={"location": location, "disaster": disaster})
    totals = joined.groupBy("city").agg(F.count(F.lit(1)).alias("fires"))
    return _city_ranking(totals, "fires", n)


def top_evacuated_cities(mart: Mart, n: int = 10) -> DataFrame:
    """Canadian cities by people evacuated (null measures left out)."""
    location = mart.location.filter(F.col("canada")).select("location_key", "city")
    joined = star(mart, ["evacuated"], dims={"location": location}).filter(F.col("evacuated").isNotNull())
    totals = joined.groupBy("city").agg(F.sum("evacuated").alias("evacuated"))
    return _city_ranking(totals, "evacuated", n)


def top_injured_cities(mart: Mart, n: int = 10) -> DataFrame:
    """Canadian cities by people injured; null measures and null cities left out."""
    location = mart.location.filter(F.col("canada") & F.col("city").isNotNull()).select("location_key", "city")
    joined = star(mart, ["injured"], dims={"location": location}).filter(F.col("injured").isNotNull())
    totals = joined.groupBy("city").agg(F.sum("injured").alias("injured"))
    return _city_ranking(totals, "injured", n)


def events_by_group(mart: Mart) -> DataFrame:
    """Fact rows per disaster group."""
    disaster = mart.disaster.select("disaster_key", "disaster_group")
    return star(mart, dims={"disaster": disaster}).groupBy("disaster_group").agg(F.count(F.lit(1)).alias("events"))


def events_by_subgroup(mart: Mart) -> DataFrame:
    """Drill-down of :func:`events_by_group` to (subgroup, group) pairs."""
    disaster = mart.disaster.select("disaster_key", "disaster_subgroup", "disaster_group")
    return (
        star(mart, dims={"disaster": disaster})
        .groupBy("disaster_subgroup", "disaster_group")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def avg_cost_by_province(mart: Mart) -> DataFrame:
    """Mean estimated and normalised cost per province (nulls skipped)."""
    location = mart.location.select("location_key", "province")
    costs = mart.costs.select("costs_key", "estimated_total_cost", "normalized_total_cost")
    joined = star(mart, dims={"location": location, "costs": costs})
    return joined.groupBy("province").agg(
        decimal_mean("estimated_total_cost").alias("avg_estimated_cost"),
        decimal_mean("normalized_total_cost").alias("avg_normalized_cost"),
    )


def avg_cost_by_city(mart: Mart, province: str = "ON") -> DataFrame:
    """Drill-down of :func:`avg_cost_by_province` into the cities of one province."""
    location = mart.location.filter(F.col("province") == province).select("location_key", "city")
    costs = mart.costs.select("costs_key", "estimated_total_cost", "normalized_total_cost")
    joined = star(mart, dims={"location": location, "costs": costs})
    return joined.groupBy("city").agg(
        decimal_mean("estimated_total_cost").alias("avg_estimated_cost"),
        decimal_mean("normalized_total_cost").alias("avg_normalized_cost"),
    )


# Jobs over a warehouse folder: (spark, folder) -> DataFrame.


def casualties_by_province_1996(spark: SparkSession, root: str) -> DataFrame:
    return casualties_by_province(load_mart(spark, root), 1996)


def deadliest_years_job(spark: SparkSession, root: str) -> DataFrame:
    return deadliest_years(load_mart(spark, root))


def bc_fatalities_by_type(spark: SparkSession, root: str) -> DataFrame:
    return fatalities_by_type(load_mart(spark, root), "BC", 2000, 2010)


def payments_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return payments_by_type(load_mart(spark, root))


def payments_by_province_job(spark: SparkSession, root: str) -> DataFrame:
    return payments_by_province(load_mart(spark, root))


def top_fire_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return top_fire_cities(load_mart(spark, root))


def top_evacuated_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return top_evacuated_cities(load_mart(spark, root))


def top_injured_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return top_injured_cities(load_mart(spark, root))


def events_by_group_job(spark: SparkSession, root: str) -> DataFrame:
    return events_by_group(load_mart(spark, root))


def events_by_subgroup_job(spark: SparkSession, root: str) -> DataFrame:
    return events_by_subgroup(load_mart(spark, root))


def avg_cost_by_province_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_cost_by_province(load_mart(spark, root))


def avg_cost_by_ontario_city(spark: SparkSession, root: str) -> DataFrame:
    return avg_cost_by_city(load_mart(spark, root), "ON")


# Reference SQL (DuckDB dialect) over the warehouse tables, used by the tests.

CASUALTIES_BY_PROVINCE_SQL = """
SELECT l.province, CAST(SUM(f.injured) AS BIGINT) AS injured, CAST(SUM(f.fatalities) AS BIGINT) AS fatalities
FROM fact_event f
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_date s ON f.start_date_key = s.date_key
JOIN dim_date e ON f.end_date_key = e.date_key
WHERE l.canada AND s.year = 1996 AND e.year = 1996
GROUP BY l.province
"""

DEADLIEST_YEARS_SQL = """
SELECT s.year AS year, CAST(SUM(f.fatalities) AS BIGINT) AS deaths
FROM fact_event f
JOIN dim_date s ON f.start_date_key = s.date_key
JOIN dim_date e ON f.end_date_key = e.date_key
WHERE s.year = e.year
GROUP BY s.year
ORDER BY deaths DESC NULLS FIRST, year ASC
LIMIT 10
"""

FATALITIES_BY_TYPE_SQL = """
SELECT d.disaster_type, CAST(SUM(f.fatalities) AS BIGINT) AS fatalities
FROM fact_event f
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_disaster d ON f.disaster_key = d.disaster_key
JOIN dim_date s ON f.start_date_key = s.date_key
JOIN dim_date e ON f.end_date_key = e.date_key
WHERE l.canada AND l.province = 'BC' AND s.year >= 2000 AND e.year <= 2010
GROUP BY d.disaster_type
"""

_PAYMENTS_SQL = """
SELECT {dim_alias}.{by},
       CAST(SUM(c.federal_payments) AS DECIMAL(28,2)) AS federal_payments,
       CAST(SUM(c.provincial_payments) AS DECIMAL(28,2)) AS provincial_payments,
       CAST(SUM(c.insurance_payments) AS DECIMAL(28,2)) AS insurance_payments,
       CAST(SUM(c.normalized_total_cost) AS DECIMAL(28,2)) AS total_normalized_cost
FROM fact_event f
JOIN {dim_table} {dim_alias} ON f.{dim_key} = {dim_alias}.{dim_key}
JOIN dim_costs c ON f.cost_key = c.costs_key
JOIN dim_date s ON f.start_date_key = s.date_key
JOIN dim_date e ON f.end_date_key = e.date_key
WHERE s.year >= 2006 AND e.year <= 2016
GROUP BY {dim_alias}.{by}
ORDER BY total_normalized_cost DESC NULLS FIRST
"""

PAYMENTS_BY_TYPE_SQL = _PAYMENTS_SQL.format(
    dim_alias="d", by="disaster_type", dim_table="dim_disaster", dim_key="disaster_key"
)
PAYMENTS_BY_PROVINCE_SQL = _PAYMENTS_SQL.format(
    dim_alias="l", by="province", dim_table="dim_location", dim_key="location_key"
)

TOP_FIRE_CITIES_SQL = """
SELECT l.city, COUNT(*) AS fires
FROM fact_event f
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_disaster d ON f.disaster_key = d.disaster_key
WHERE l.canada AND d.disaster_subgroup LIKE '%Fire%'
GROUP BY l.city
ORDER BY fires DESC, l.city ASC NULLS LAST
LIMIT 10
"""

TOP_EVACUATED_CITIES_SQL = """
SELECT l.city, CAST(SUM(f.evacuated) AS BIGINT) AS evacuated
FROM fact_event f
JOIN dim_location l ON f.location_key = l.location_key
WHERE l.canada AND f.evacuated IS NOT NULL
GROUP BY l.city
ORDER BY evacuated DESC NULLS FIRST, l.city ASC NULLS LAST
LIMIT 10
"""

TOP_INJURED_CITIES_SQL = """
SELECT l.city, CAST(SUM(f.injured) AS BIGINT) AS injured
FROM fact_event f
JOIN dim_location l ON f.location_key = l.location_key
WHERE l.canada AND f.injured IS NOT NULL AND l.city IS NOT NULL
GROUP BY l.city
ORDER BY injured DESC NULLS FIRST, l.city ASC NULLS LAST
LIMIT 10
"""

EVENTS_BY_GROUP_SQL = """
SELECT d.disaster_group, COUNT(*) AS events
FROM fact_event f JOIN dim_disaster d ON f.disaster_key = d.disaster_key
GROUP BY d.disaster_group
"""

EVENTS_BY_SUBGROUP_SQL = """
SELECT d.disaster_subgroup, d.disaster_group, COUNT(*) AS events
FROM fact_event f JOIN dim_disaster d ON f.disaster_key = d.disaster_key
GROUP BY d.disaster_subgroup, d.disaster_group
"""

AVG_COST_BY_PROVINCE_SQL = """
SELECT l.province,
       CAST(SUM(c.estimated_total_cost) AS DOUBLE) / NULLIF(COUNT(c.estimated_total_cost), 0) AS avg_estimated_cost,
       CAST(SUM(c.normalized_total_cost) AS DOUBLE) / NULLIF(COUNT(c.normalized_total_cost), 0) AS avg_normalized_cost
FROM fact_event f
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_costs c ON f.cost_key = c.costs_key
GROUP BY l.province
"""

AVG_COST_BY_CITY_SQL = """
SELECT l.city,
       CAST(SUM(c.estimated_total_cost) AS DOUBLE) / NULLIF(COUNT(c.estimated_total_cost), 0) AS avg_estimated_cost,
       CAST(SUM(c.normalized_total_cost) AS DOUBLE) / NULLIF(COUNT(c.normalized_total_cost), 0) AS avg_normalized_cost
FROM fact_event f
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_costs c ON f.cost_key = c.costs_key
WHERE l.province = 'ON'
GROUP BY l.city
"""
