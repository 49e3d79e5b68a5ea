"""Episodes, monthly snapshots and repair of a mart, against brute force and SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from perilmart.functions.places import alias_rules
from perilmart.operators.audit import foreign_key_violations, primary_key_violations
from perilmart.operators.spans import merge_overlapping, monthly_balance
from perilmart.plans import intervals, repair
from perilmart.plans.register import read_clean_register
from perilmart.sources.tables import load_mart, province_aliases

from .conftest import duck_rows, same_rows, spark_rows

DAY = dt.date(2001, 3, 1)


def linked(rows):
    """Episodes by comparing every span with every other: (key, start, end, events, sum)."""
    left, found = list(rows), []
    while left:
        group, grew = [left.pop()], True
        while grew:
            near = [r for r in left if any(r[0] == g[0] and r[1] <= g[2] and g[1] <= r[2] for g in group)]
            grew = bool(near)
            group += near
            for r in near:
                left.remove(r)
        tolls = [r[3] for r in group if r[3] is not None]
        found.append((group[0][0], min(r[1] for r in group), max(r[2] for r in group), len(group), sum(tolls) if tolls else None))
    return found


def test_overlapping_spans_are_linked(spark):
    span = lambda key, a, b, toll=None: (key, DAY + dt.timedelta(a), DAY + dt.timedelta(b), toll)
    rng = random.Random(3)
    rows = [span("x", 0, 4), span("x", 3, 8), span("x", 8, 11), span("y", 0, 4, 1), span("y", 5, 8), span(None, 1, 1)]
    for key in ("hot", "hot", "hot", "z", None):
        for a in (rng.randrange(400) for _ in range(60)):
            rows.append(span(key, a, a + rng.choice([0, 0, 1, 3, 20]), rng.choice([None, 0, 5])))
    rows += rows[:40]
    df = spark.createDataFrame(rows, "key string, start date, end date, toll int").repartition(5)
    same_rows(spark_rows(merge_overlapping(df, ["key"], "start", "end", ["toll"])), linked(rows))
    assert merge_overlapping(df.limit(0), ["key"], "start", "end").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_episodes_of_the_register(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rules = alias_rules(province_aliases(spark, root))
    found = intervals.disaster_episodes(spark, root).collect()
    place = intervals.parse_place_compat(F.col("place"), rules)
    rows = read_clean_register(spark, root).select(F.struct(place["province"], place["city"], "event_type"), "start_date", "end_date", "fatalities")
    valid = [((*r[0],), *r[1:]) for r in rows.collect() if r[0][1] and r[0][2] is not None and r[1] and r[2] and r[2] >= r[1]]
    assert sum(r.events for r in found) == len(valid)
    same_rows(
        [(r.province, r.city, r.event_type, r.start_date, r.end_date, r.events, r.fatalities) for r in found],
        [(*key, *rest) for k in {v[0] for v in valid} for key, *rest in linked([v for v in valid if v[0] == k])],
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_snapshot_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    same_rows(spark_rows(intervals.monthly_event_snapshot(spark, root)), duck_rows(root, intervals.MONTHLY_EVENT_SNAPSHOT_SQL))


def test_balance_is_carried_over_quiet_months(spark):
    # One event over months 10 to 13, one within month 20; another key has its own.
    changes = spark.createDataFrame([("a", 10, 1, 0), ("a", 13, 0, 1), ("a", 20, 1, 1), (None, 5, 2, 2)], "k string, month int, started long, ended long")
    expected = [("a", 10, 1, 1, 0), ("a", 11, 1, 0, 0), ("a", 12, 1, 0, 0), ("a", 13, 1, 0, 1), ("a", 20, 1, 1, 1), (None, 5, 2, 2, 2)]
    same_rows(spark_rows(monthly_balance(changes, "k")), expected)


def test_copies_stay_once_and_reused_keys_go(spark):
    # Made-up members: key 1 has copies, one with null, key 2 was reused, and one key is null.
    rows = [(1, "a", None), (1, "a", None), (2, "b", 1), (2, "b", None), (2, "b", 1), (3, "", 0), (None, "x", 1)]
    sound, aside = repair.split_members(spark.createDataFrame(rows, "k long, name string, n int"))
    same_rows(spark_rows(sound), [(1, "a", None), (3, "", 0)])
    same_rows(spark_rows(aside), [(2, "b", 1), (2, "b", None), (None, "x", 1)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_mart_keeps_every_event(spark, data_root, folder, tmp_path):
    root = f"{data_root}/{folder}"
    damaged = load_mart(spark, root)
    assert primary_key_violations(damaged.dimensions()).count()
    mart = repair.repair_mart_to(damaged, str(tmp_path / "once"))
    facts = spark_rows(mart.fact)
    same_rows(facts, duck_rows(root, repair.REPAIR_MART_SQL))
    assert len(facts) == damaged.fact.select("event_key").distinct().count()
    assert not primary_key_violations(mart.dimensions()).count()
    assert not foreign_key_violations(mart.fact, mart.dimensions()).count()
    again = repair.repair_mart_to(mart, str(tmp_path / "twice"))
    for name, table in mart.tables().items():
        assert table.exceptAll(again.tables()[name]).count() == again.tables()[name].exceptAll(table).count() == 0
    assert spark.read.parquet(str(tmp_path / "once" / "quarantine_location")).count() > 0
    assert spark.read.parquet(str(tmp_path / "twice" / "quarantine_location")).count() == 0
