"""The twelve OLAP reports against DuckDB over the same warehouse tables."""

from __future__ import annotations

import pytest

from perilmart.plans import olap
from perilmart.sources.tables import load_mart

from .conftest import duck_rows, same_rows, spark_rows

CASES = [
    ("casualties", lambda m: olap.casualties_by_province(m), olap.CASUALTIES_BY_PROVINCE_SQL, False),
    ("deadliest", lambda m: olap.deadliest_years(m), olap.DEADLIEST_YEARS_SQL, True),
    ("bc", lambda m: olap.fatalities_by_type(m), olap.FATALITIES_BY_TYPE_SQL, False),
    ("pay_type", lambda m: olap.payments_by_type(m), olap.PAYMENTS_BY_TYPE_SQL, False),
    ("pay_prov", lambda m: olap.payments_by_province(m), olap.PAYMENTS_BY_PROVINCE_SQL, False),
    ("fire", lambda m: olap.top_fire_cities(m), olap.TOP_FIRE_CITIES_SQL, True),
    ("evacuated", lambda m: olap.top_evacuated_cities(m), olap.TOP_EVACUATED_CITIES_SQL, True),
    ("injured", lambda m: olap.top_injured_cities(m), olap.TOP_INJURED_CITIES_SQL, True),
    ("group", lambda m: olap.events_by_group(m), olap.EVENTS_BY_GROUP_SQL, False),
    ("subgroup", lambda m: olap.events_by_subgroup(m), olap.EVENTS_BY_SUBGROUP_SQL, False),
    ("avg_prov", lambda m: olap.avg_cost_by_province(m), olap.AVG_COST_BY_PROVINCE_SQL, False),
    ("avg_city", lambda m: olap.avg_cost_by_city(m), olap.AVG_COST_BY_CITY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder, name, build, sql, ordered):
    root = f"{data_root}/{folder}"
    mart = load_mart(spark, root)
    same_rows(spark_rows(build(mart)), duck_rows(root, sql), ordered=ordered)


def test_payments_sorted_nulls_first(spark, odd):
    rows = spark_rows(olap.payments_by_province(load_mart(spark, odd)))
    totals = [r[-1] for r in rows]
    nulls = [t for t in totals if t is None]
    assert totals[: len(nulls)] == nulls
    rest = totals[len(nulls):]
    assert rest == sorted(rest, reverse=True)


def test_subgroups_add_up_to_groups(spark, odd):
    mart = load_mart(spark, odd)
    groups = {r[0]: r[1] for r in spark_rows(olap.events_by_group(mart))}
    sub = {}
    for _, group, events in spark_rows(olap.events_by_subgroup(mart)):
        sub[group] = sub.get(group, 0) + events
    assert sub == groups
