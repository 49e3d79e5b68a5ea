"""Staging: dense keys, first-appearance order, first-match lookups, audits,
and the register reports against DuckDB."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from perilmart import schema as S
from perilmart.operators.audit import foreign_key_violations, primary_key_violations
from perilmart.operators.keys import dense_keys
from perilmart.plans import batches, register, staging
from perilmart.functions.places import alias_rules
from perilmart.sources.tables import Mart, load_mart, province_aliases, raw_register

from .conftest import duck_rows, same_rows, spark_rows

RULES = {"ON": "ON", "QC": "QC", "NS": "NS", "BC": "BC", "NT": "Northwest Territories"}


def raw_rows(spark, rows):
    """Register lines from dicts; unspecified cells are null."""
    import datetime as dt

    full = []
    for i, r in enumerate(rows, start=1):
        base = {c: None for c in S.RAW_REGISTER.fieldNames()}
        base.update(source_row_id=i * 10, received_at=dt.datetime(2020, 1, 1))
        base.update(r)
        full.append(Row(**base))
    return spark.createDataFrame(full, S.RAW_REGISTER)


def prepared(spark, rows):
    return staging.prepare(register.clean_register(raw_rows(spark, rows)), RULES)


@pytest.mark.parametrize("outlier", [0, 1 << 62])
def test_dense_keys_match_row_number(spark, outlier):
    """Also where one ordinal lies far from all others."""
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3 + F.when(F.col("id") == 4321, outlier).otherwise(0)).alias("ord"))
    keyed = dense_keys(df, "ord", "k", ranges=17)
    expected = df.select("ord", (F.row_number().over(Window.orderBy("ord")) - 1).alias("k"))
    assert sorted(spark_rows(keyed.select("ord", "k"))) == sorted(spark_rows(expected))


def test_members_keyed_in_first_appearance_order(spark):
    # Made-up register lines: places B, A, B, C in source order.
    p = prepared(spark, [{"place": "Bee ON"}, {"place": "Ay QC"}, {"place": "Bee ON"}, {"place": "Cee NS"}])
    dim = staging.build_dim_location(p)
    assert sorted((r["location_key"], r["city"]) for r in dim.collect()) == [(0, "Bee"), (1, "Ay"), (2, "Cee")]


def test_dates_stack_start_before_end(spark):
    # Events (d1, d3) and (d2, d1) give keys d1=0, d2=1, d3=2.
    p = prepared(
        spark,
        [
            {"start_date": "2001-01-01", "end_date": "2003-03-03"},
            {"start_date": "2002-02-02", "end_date": "2001-01-01"},
        ],
    )
    dim = staging.build_dim_date(p)
    got = sorted((r["date_key"], r["year"]) for r in dim.collect())
    assert got == [(0, 2001), (1, 2002), (2, 2003)]


def test_first_match_lookups(spark):
    p = prepared(
        spark,
        [
            # Two earthquakes of one path: both facts point at the first member.
            {"event_type": "Earthquake", "event_subgroup": "Geological", "event_group": "Natural",
             "event_category": "Disaster", "magnitude": Decimal("6.00"), "place": "Ottawa ON", "comments": "same"},
            {"event_type": "Earthquake", "event_subgroup": "Geological", "event_group": "Natural",
             "event_category": "Disaster", "magnitude": Decimal("7.80"), "place": "St. John's NS", "comments": "same"},
            # Costs differing only in provincial payments share the first member.
            {"estimated_total_cost": Decimal("10.00"), "provincial_dfaa_payments": Decimal("1.00"),
             "comments": "it's"},
            {"estimated_total_cost": Decimal("10.00"), "provincial_dfaa_payments": Decimal("2.00")},
        ],
    )
    dims = staging.build_dimensions(spark, p)
    fact = {r["event_key"]: r for r in staging.build_fact(p, dims).collect()}
    assert fact[10]["disaster_key"] == fact[20]["disaster_key"] == 0
    assert dims["disaster"].count() >= 2
    assert fact[30]["cost_key"] == fact[40]["cost_key"]
    assert dims["costs"].filter(F.col("estimated_total_cost") == 10).count() == 2
    # Identical comments share the first summary; an apostrophe never resolves.
    assert fact[10]["summary_key"] == fact[20]["summary_key"] == 0
    assert fact[30]["summary_key"] is None
    # The apostrophe in the parsed city leaves the location key null.
    assert fact[10]["location_key"] is not None and fact[20]["location_key"] is None
    # All-null costs resolve; a null place does not.
    assert fact[40]["location_key"] is None
    assert all(r["pop_stats_key"] == 0 and r["weather_key"] == 0 for r in fact.values())


def test_rows_with_only_unreadable_cells_are_kept(spark, tmp_path):
    raw = raw_rows(spark, [{"start_date": "unknown"}, {"place": "12345"}, {}])
    assert sorted(r["source_row_id"] for r in register.clean_register(raw).collect()) == [10, 20]
    raw.write.parquet(str(tmp_path / "event_register.parquet"))
    aliases = "rule_order int, alias string, province string"
    spark.createDataFrame([(1, "ON", "ON")], aliases).write.parquet(str(tmp_path / "province_alias.parquet"))
    assert register.clean_register_job(spark, str(tmp_path)).count() == 2
    loaded = staging.stage_mart_to(spark, str(tmp_path), str(tmp_path / "mart"))
    assert spark.read.parquet(f"{loaded.out_dir}/fact_table").count() == 2


def test_blank_and_note_rows_are_quarantined(spark):
    raw = raw_rows(spark, [{}, {"event_category": "Note: see annex"}, {"place": "Ottawa ON"}, {"fatalities": 0}])
    clean, quarantine = register.split_register(raw)
    assert sorted(r["source_row_id"] for r in clean.collect()) == [30, 40]
    assert sorted((r["source_row_id"], r["reason"]) for r in quarantine.collect()) == [(10, "blank"), (20, "note")]


def test_audits_find_planted_faults(spark):
    # Made-up star with a repeated key, a null key and an orphan foreign key.
    dim = spark.createDataFrame([(0, "a"), (0, "b"), (None, "c"), (1, "d")], "location_key long, city string")
    pk = spark_rows(primary_key_violations({"dim_location": dim}))
    assert sorted(pk, key=str) == sorted([("dim_location", 0, 2), ("dim_location", None, 1)], key=str)
    fact = spark.createDataFrame([(1,), (5,), (5,), (None,)], "location_key long")
    fk = spark_rows(foreign_key_violations(fact, {"dim_location": dim}, {"location_key": ("dim_location", "location_key")}))
    assert fk == [("location_key", 5, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audits_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    mart = load_mart(spark, root)
    same_rows(spark_rows(primary_key_violations(mart.dimensions())), duck_rows(root, staging.AUDIT_PRIMARY_KEYS_SQL))
    same_rows(
        spark_rows(foreign_key_violations(mart.fact, mart.dimensions())), duck_rows(root, staging.AUDIT_FOREIGN_KEYS_SQL)
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_reports_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    same_rows(spark_rows(register.late_reports_job(spark, root)), duck_rows(root, register.LATE_REPORTS_SQL))
    same_rows(
        spark_rows(register.event_duration_by_type_job(spark, root)), duck_rows(root, register.EVENT_DURATION_BY_TYPE_SQL)
    )
    same_rows(
        spark_rows(register.merged_provincial_payments_job(spark, root)),
        duck_rows(root, register.MERGED_PROVINCIAL_PAYMENTS_SQL),
    )


def test_stage_and_rerun_give_the_same_mart(spark, odd):
    out = tempfile.mkdtemp(prefix="perilmart-mart-")
    once = staging.stage_mart_to(spark, odd, os.path.join(out, "once"))
    again_dir = os.path.join(out, "again")
    with pytest.raises(staging.LoadInterrupted):
        staging.stage_mart_to(spark, odd, again_dir, stop_after=2)
    assert staging.interrupted_loads(spark, again_dir) == 1
    again = staging.stage_mart_to(spark, odd, again_dir)
    assert once.counts == again.counts
    assert again.unfinished == 1 and staging.interrupted_loads(spark, again_dir) == 0
    assert staging.current_mart(spark, again_dir) == again.out_dir
    clean = register.read_clean_register(spark, odd).count()
    assert once.counts["fact_table"] == once.counts["summary"] == clean
    for name in staging.MART_FILES.values():
        a = spark.read.parquet(os.path.join(once.out_dir, name))
        b = spark.read.parquet(os.path.join(again.out_dir, name))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staged_mart_is_queryable_by_name(spark, odd):
    from perilmart.sources.catalog import create_mart

    out = tempfile.mkdtemp(prefix="perilmart-catalog-")
    result = staging.stage_mart_to(spark, odd, out)
    create_mart(spark, "staged_mart", result.out_dir)
    rows = spark.sql("SELECT COUNT(*) FROM staged_mart.fact_table f JOIN staged_mart.location l USING (location_key)")
    assert rows.first()[0] <= result.counts["fact_table"]
    assert spark.table("staged_mart.date").count() == result.counts["date"]


def test_later_batch_is_appended_once(spark, odd, tmp_path):
    raw = raw_register(spark, odd).withColumn("late", F.col("source_row_id") % 3 == 0)
    for name, late in (("first", False), ("second", True)):
        raw.filter(F.col("late") == late).drop("late").write.parquet(str(tmp_path / name / "event_register.parquet"))
        province_aliases(spark, odd).write.parquet(str(tmp_path / name / "province_alias.parquet"))
    mart_dir = str(tmp_path / "mart")
    staging.stage_mart_to(spark, str(tmp_path / "first"), mart_dir)
    appended = batches.append_to_mart(spark, str(tmp_path / "second"), mart_dir)
    assert appended.counts["fact_table"] == appended.counts["summary"] > 0
    assert set(batches.append_to_mart(spark, str(tmp_path / "second"), mart_dir).counts.values()) == {0}

    mart = staging.read_mart(spark, mart_dir)
    assert mart.fact.count() == mart.fact.select("event_key").distinct().count() == register.read_clean_register(spark, odd).count()
    # Keys may differ from those of one load of everything; what facts point at may not.
    staging.stage_mart_to(spark, odd, str(tmp_path / "whole"))
    whole = staging.read_mart(spark, str(tmp_path / "whole"))
    places = [
        x.fact.join(x.location, "location_key", "left").select("event_key", "city", "province", "country", "fatalities") for x in (mart, whole)
    ]
    assert places[0].exceptAll(places[1]).count() == 0 and places[1].exceptAll(places[0]).count() == 0


REGISTER_EVENTS_SQL = (
    "SELECT source_row_id, fatalities, injured, evacuated FROM event_register WHERE NOT ("
    + " AND ".join(f"{c} IS NULL" for c in S.REGISTER_DATA_COLUMNS)
    + ") AND NOT coalesce(starts_with(event_category, 'Note:'), false)"
)


def test_any_split_into_batches_gives_the_same_events(spark, odd, tmp_path):
    raw = raw_register(spark, odd)
    rules = alias_rules(province_aliases(spark, odd))
    by_year = batches.incremental_mart_load(spark, odd).collect()

    staging.stage_mart_to(spark, odd, str(tmp_path / "whole"))
    whole = batches.described_facts(staging.read_mart(spark, str(tmp_path / "whole"))).collect()
    assert len(by_year) == len(whole) and set(by_year) == set(whole)

    out = str(tmp_path / "mart")
    thirds = [raw.filter(F.col("source_row_id") % 3 == i) for i in range(3)]
    mart = None
    for i, rows in enumerate([thirds[2], thirds[0], thirds[2].union(thirds[1])]):
        earlier = mart and {x: getattr(mart, x).collect() for x in batches.MEMBERS}
        result = batches.load_batch(spark, out, f"third {i}", rows, rules)
        assert result.counts["fact_table"] == result.counts["summary"] > 0 and result.set_aside > 0
        mart = staging.read_mart(spark, out)
        assert not primary_key_violations(mart.dimensions()).count()
        assert not foreign_key_violations(mart.fact, mart.dimensions()).count()
        if earlier:  # Keys once given stay.
            assert all(set(rows) <= set(getattr(mart, x).collect()) for x, rows in earlier.items())
    # Overlapping and repeated batches add nothing twice, nor do they set aside a row again.
    again = batches.load_batch(spark, out, "again", raw, rules)
    assert not any(again.counts.values()) and not again.set_aside
    assert set(batches.described_facts(staging.read_mart(spark, out)).collect()) == set(whole)
    measures = mart.fact.select("event_key", "fatalities", "injured", "evacuated")
    same_rows(spark_rows(measures), duck_rows(odd, REGISTER_EVENTS_SQL))


def test_batch_that_breaks_a_key_is_refused(spark, odd, tmp_path):
    out = str(tmp_path / "mart")
    staging.stage_mart_to(spark, odd, out)
    mart = staging.read_mart(spark, out)
    keys = {name: getattr(mart, name).limit(1) for name in ("date", "location", "disaster", "costs", "summary")}
    added = Mart(**keys, fact=mart.fact.limit(0), population=None, weather=None)
    with pytest.raises(RuntimeError, match="reused"):
        batches.audit_batch(mart, added, mart)
