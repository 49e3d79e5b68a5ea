"""Multi-level reports over the star: hierarchy roll-ups, a cross-tab, top cities
per province, a fatality trend, payment coverage and a season profile.

Every report aggregates the fact at its finest grouping first (partial
aggregation runs before the shuffle), and does subtotalling, ranking or
trailing windows only on that already small per-group result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.star import cross_tab, hierarchy_rollup, star, top_n_per_group
from ..sources.tables import Mart, load_mart


def _rows():
    return F.count(F.lit(1))


def casualty_rollup_place(mart: Mart) -> DataFrame:
    """Events and casualties at every level of country > province > city."""
    location = mart.location.select("location_key", "country", "province", "city")
    joined = star(mart, ["fatalities", "injured", "evacuated"], dims={"location": location})
    return hierarchy_rollup(
        joined,
        ["country", "province", "city"],
        {
            "events": _rows(),
            "fatalities": F.sum("fatalities"),
            "injured": F.sum("injured"),
            "evacuated": F.sum("evacuated"),
        },
        {"events": "sum", "fatalities": "sum", "injured": "sum", "evacuated": "sum"},
    )


def event_drilldown_taxonomy(mart: Mart) -> DataFrame:
    """Events and fatalities at every level of category > group > subgroup > type."""
    levels = ["disaster_category", "disaster_group", "disaster_subgroup", "disaster_type"]
    disaster = mart.disaster.select("disaster_key", *levels)
    joined = star(mart, ["fatalities"], dims={"disaster": disaster})
    return hierarchy_rollup(
        joined,
        levels,
        {"events": _rows(), "fatalities": F.sum("fatalities")},
        {"events": "sum", "fatalities": "sum"},
    )


def cost_rollup_time(mart: Mart) -> DataFrame:
    """Estimated and normalised cost by start year > month, with subtotals."""
    costs = mart.costs.select("costs_key", "estimated_total_cost", "normalized_total_cost")
    joined = star(mart, dims={"costs": costs}, dates={"start": ["year", "month"]}).withColumnsRenamed(
        {"start_year": "year", "start_month": "month"}
    )
    return hierarchy_rollup(
        joined,
        ["year", "month"],
        {
            "events": _rows(),
            "total_estimated_cost": F.sum("estimated_total_cost"),
            "total_normalized_cost": F.sum("normalized_total_cost"),
        },
        {"events": "sum", "total_estimated_cost": "sum", "total_normalized_cost": "sum"},
    )


def events_by_province_year(mart: Mart) -> DataFrame:
    """Events by province and start year with row, column and grand totals."""
    location = mart.location.select("location_key", "province")
    joined = star(mart, dims={"location": location}, dates={"start": ["year"]}).withColumnRenamed(
        "start_year", "year"
    )
    return cross_tab(joined, "province", "year", {"events": _rows()}, {"events": "sum"})


def top_cities_per_province(mart: Mart, n: int = 3) -> DataFrame:
    """The ``n`` Canadian cities with the most events in each province."""
    location = mart.location.filter(F.col("canada")).select("location_key", "province", "city")
    counts = star(mart, dims={"location": location}).groupBy("province", "city").agg(_rows().alias("events"))
    ranked = top_n_per_group(counts, "province", [F.desc("events"), F.asc_nulls_last("city")], n)
    return ranked.select("province", F.col("rank").cast("int").alias("rank"), "city", "events")


def yearly_fatality_trend(mart: Mart, span: int = 5) -> DataFrame:
    """Fatalities per start year and the mean of the present years' totals over
    the trailing ``span`` years (by year value, so gaps stay gaps).

    The window runs over the per-year totals, one row per year, so it stays
    tiny however large the fact grows.
    """
    joined = star(mart, ["fatalities"], dates={"start": ["year"]}).filter(F.col("start_year").isNotNull())
    yearly = joined.groupBy(F.col("start_year").alias("year")).agg(F.sum("fatalities").alias("fatalities"))
    trailing = Window.orderBy("year").rangeBetween(-(span - 1), 0)
    return yearly.select("year", "fatalities", F.avg("fatalities").over(trailing).alias("trend_5y"))


def cost_coverage_by_province(mart: Mart) -> DataFrame:
    """Estimated cost per province against what the three payers covered."""
    location = mart.location.select("location_key", "province")
    costs = mart.costs.select(
        "costs_key", "estimated_total_cost", "federal_payments", "provincial_payments", "insurance_payments"
    )
    sums = (
        star(mart, dims={"location": location, "costs": costs})
        .groupBy("province")
        .agg(
            F.sum("estimated_total_cost").alias("estimated"),
            F.sum("federal_payments").alias("federal"),
            F.sum("provincial_payments").alias("provincial"),
            F.sum("insurance_payments").alias("insurance"),
        )
    )
    zero = F.lit(0).cast("decimal(28,2)")
    paid = (
        F.coalesce("federal", zero) + F.coalesce("provincial", zero) + F.coalesce("insurance", zero)
    ).cast("decimal(28,2)")
    return sums.select(
        "province",
        "estimated",
        paid.alias("paid"),
        F.when(F.col("estimated") != 0, paid.cast("double") / F.col("estimated").cast("double")).alias("coverage"),
    )


def season_weekend_profile(mart: Mart) -> DataFrame:
    """Events, fatalities and injuries by season and weekend flag of the start date."""
    joined = star(mart, ["fatalities", "injured"], dates={"start": ["season_canada", "weekend"]})
    return joined.groupBy(
        F.col("start_season_canada").alias("season_canada"), F.col("start_weekend").alias("weekend")
    ).agg(_rows().alias("events"), F.sum("fatalities").alias("fatalities"), F.sum("injured").alias("injured"))


def keyword_frequency(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` words most often chosen as a summary keyword.

    A row counts once per distinct word among its three keywords.
    """
    words = summary.select(
        F.explode(F.array_distinct(F.array("keyword1", "keyword2", "keyword3"))).alias("word")
    ).filter(F.col("word").isNotNull() & (F.col("word") != ""))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("summaries"))
    return counts.orderBy(F.desc("summaries"), F.asc("word")).limit(n)


def casualty_rollup_place_job(spark: SparkSession, root: str) -> DataFrame:
    return casualty_rollup_place(load_mart(spark, root))


def event_drilldown_taxonomy_job(spark: SparkSession, root: str) -> DataFrame:
    return event_drilldown_taxonomy(load_mart(spark, root))


def cost_rollup_time_job(spark: SparkSession, root: str) -> DataFrame:
    return cost_rollup_time(load_mart(spark, root))


def events_by_province_year_job(spark: SparkSession, root: str) -> DataFrame:
    return events_by_province_year(load_mart(spark, root))


def top_cities_per_province_job(spark: SparkSession, root: str) -> DataFrame:
    return top_cities_per_province(load_mart(spark, root))


def yearly_fatality_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_fatality_trend(load_mart(spark, root))


def cost_coverage_by_province_job(spark: SparkSession, root: str) -> DataFrame:
    return cost_coverage_by_province(load_mart(spark, root))


def season_weekend_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return season_weekend_profile(load_mart(spark, root))


def keyword_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return keyword_frequency(load_mart(spark, root).summary)


# Reference SQL (DuckDB dialect) over the warehouse tables, used by the tests.

CASUALTY_ROLLUP_PLACE_SQL = """
SELECT CAST(3 - (GROUPING(l.country) + GROUPING(l.province) + GROUPING(l.city)) AS INTEGER) AS level,
       l.country, l.province, l.city, COUNT(*) AS events,
       CAST(SUM(f.fatalities) AS BIGINT) AS fatalities, CAST(SUM(f.injured) AS BIGINT) AS injured,
       CAST(SUM(f.evacuated) AS BIGINT) AS evacuated
FROM fact_event f JOIN dim_location l ON f.location_key = l.location_key
GROUP BY ROLLUP (l.country, l.province, l.city)
"""

EVENT_DRILLDOWN_TAXONOMY_SQL = """
SELECT CAST(4 - (GROUPING(d.disaster_category) + GROUPING(d.disaster_group) + GROUPING(d.disaster_subgroup)
                 + GROUPING(d.disaster_type)) AS INTEGER) AS level,
       d.disaster_category, d.disaster_group, d.disaster_subgroup, d.disaster_type,
       COUNT(*) AS events, CAST(SUM(f.fatalities) AS BIGINT) AS fatalities
FROM fact_event f JOIN dim_disaster d ON f.disaster_key = d.disaster_key
GROUP BY ROLLUP (d.disaster_category, d.disaster_group, d.disaster_subgroup, d.disaster_type)
"""

COST_ROLLUP_TIME_SQL = """
SELECT CAST(2 - (GROUPING(s.year) + GROUPING(s.month)) AS INTEGER) AS level, s.year, s.month,
       COUNT(*) AS events,
       CAST(SUM(c.estimated_total_cost) AS DECIMAL(28,2)) AS total_estimated_cost,
       CAST(SUM(c.normalized_total_cost) AS DECIMAL(28,2)) AS total_normalized_cost
FROM fact_event f
JOIN dim_date s ON f.start_date_key = s.date_key
JOIN dim_costs c ON f.cost_key = c.costs_key
GROUP BY ROLLUP (s.year, s.month)
"""

EVENTS_BY_PROVINCE_YEAR_SQL = """
SELECT l.province, s.year, GROUPING(l.province) = 1 AS province_all, GROUPING(s.year) = 1 AS year_all,
       COUNT(*) AS events
FROM fact_event f
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_date s ON f.start_date_key = s.date_key
GROUP BY CUBE (l.province, s.year)
"""

TOP_CITIES_PER_PROVINCE_SQL = """
SELECT province, CAST(rank AS INTEGER) AS rank, city, events FROM (
  SELECT province, city, events,
         ROW_NUMBER() OVER (PARTITION BY province ORDER BY events DESC, city ASC NULLS LAST) AS rank
  FROM (SELECT l.province, l.city, COUNT(*) AS events
        FROM fact_event f JOIN dim_location l ON f.location_key = l.location_key
        WHERE l.canada GROUP BY l.province, l.city)
) WHERE rank <= 3
"""

YEARLY_FATALITY_TREND_SQL = """
SELECT year, fatalities,
       AVG(fatalities) OVER (ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS trend_5y
FROM (SELECT s.year, CAST(SUM(f.fatalities) AS BIGINT) AS fatalities
      FROM fact_event f JOIN dim_date s ON f.start_date_key = s.date_key
      WHERE s.year IS NOT NULL GROUP BY s.year)
"""

COST_COVERAGE_BY_PROVINCE_SQL = """
SELECT province, estimated, paid,
       CASE WHEN estimated <> 0 THEN CAST(paid AS DOUBLE) / CAST(estimated AS DOUBLE) END AS coverage
FROM (SELECT l.province,
             CAST(SUM(c.estimated_total_cost) AS DECIMAL(28,2)) AS estimated,
             CAST(COALESCE(SUM(c.federal_payments), 0) + COALESCE(SUM(c.provincial_payments), 0)
                  + COALESCE(SUM(c.insurance_payments), 0) AS DECIMAL(28,2)) AS paid
      FROM fact_event f
      JOIN dim_location l ON f.location_key = l.location_key
      JOIN dim_costs c ON f.cost_key = c.costs_key
      GROUP BY l.province)
"""

SEASON_WEEKEND_PROFILE_SQL = """
SELECT s.season_canada, s.weekend, COUNT(*) AS events,
       CAST(SUM(f.fatalities) AS BIGINT) AS fatalities, CAST(SUM(f.injured) AS BIGINT) AS injured
FROM fact_event f JOIN dim_date s ON f.start_date_key = s.date_key
GROUP BY s.season_canada, s.weekend
"""

KEYWORD_FREQUENCY_SQL = """
SELECT word, COUNT(*) AS summaries FROM (
  SELECT DISTINCT summary_row, word FROM (
    SELECT ROW_NUMBER() OVER () AS summary_row, keyword1, keyword2, keyword3 FROM dim_summary
  ) UNPIVOT (word FOR slot IN (keyword1, keyword2, keyword3))
) WHERE word IS NOT NULL AND word <> ''
GROUP BY word ORDER BY summaries DESC, word ASC LIMIT 20
"""
