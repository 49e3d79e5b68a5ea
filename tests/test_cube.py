"""Multi-level reports against DuckDB over the same warehouse tables."""

from __future__ import annotations

import pytest

from perilmart.plans import cube
from perilmart.sources.tables import load_mart

from .conftest import duck_rows, same_rows, spark_rows

CASES = [
    ("place", lambda m: cube.casualty_rollup_place(m), cube.CASUALTY_ROLLUP_PLACE_SQL, False),
    ("taxonomy", lambda m: cube.event_drilldown_taxonomy(m), cube.EVENT_DRILLDOWN_TAXONOMY_SQL, False),
    ("time", lambda m: cube.cost_rollup_time(m), cube.COST_ROLLUP_TIME_SQL, False),
    ("crosstab", lambda m: cube.events_by_province_year(m), cube.EVENTS_BY_PROVINCE_YEAR_SQL, False),
    ("top3", lambda m: cube.top_cities_per_province(m), cube.TOP_CITIES_PER_PROVINCE_SQL, False),
    ("trend", lambda m: cube.yearly_fatality_trend(m), cube.YEARLY_FATALITY_TREND_SQL, False),
    ("coverage", lambda m: cube.cost_coverage_by_province(m), cube.COST_COVERAGE_BY_PROVINCE_SQL, False),
    ("season", lambda m: cube.season_weekend_profile(m), cube.SEASON_WEEKEND_PROFILE_SQL, False),
    ("keywords", lambda m: cube.keyword_frequency(m.summary), cube.KEYWORD_FREQUENCY_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder, name, build, sql, ordered):
    root = f"{data_root}/{folder}"
    same_rows(spark_rows(build(load_mart(spark, root))), duck_rows(root, sql), ordered=ordered)


def test_rollup_children_add_up(spark, odd):
    rows = spark_rows(cube.casualty_rollup_place(load_mart(spark, odd)))
    total = [r for r in rows if r[0] == 0][0][4]
    assert sum(r[4] for r in rows if r[0] == 1) == total
    assert sum(r[4] for r in rows if r[0] == 3) == total


def test_trend_uses_year_values_not_rows(spark):
    from pyspark.sql import Row

    from perilmart.sources.tables import Mart

    # Made-up mart: years 2000, 2001 and 2010; 2010's window holds only itself.
    date = spark.createDataFrame(
        [Row(date_key=1, year=2000), Row(date_key=2, year=2001), Row(date_key=3, year=2010)]
    )
    fact = spark.createDataFrame(
        [Row(start_date_key=1, fatalities=10), Row(start_date_key=2, fatalities=None), Row(start_date_key=3, fatalities=4)],
        "start_date_key long, fatalities int",
    )
    mart = Mart(fact, date, *[None] * 6)
    got = {r[0]: (r[1], r[2]) for r in spark_rows(cube.yearly_fatality_trend(mart))}
    assert got == {2000: (10, 10.0), 2001: (None, 10.0), 2010: (4, 4.0)}


def test_cost_totals_keep_the_type_of_a_plain_sum(spark, sf001):
    types = dict(cube.cost_rollup_time_job(spark, sf001).dtypes)
    assert types["total_estimated_cost"] == types["total_normalized_cost"] == "decimal(28,2)"
